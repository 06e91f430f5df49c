"""Content negotiation: select the media type to request from a method."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_compact,
    array_max,
    lit,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from restframe.functions import mime
from restframe.functions.arrays import let, with_pushdown_barrier
from restframe.plans.joins import lookup_join


def negotiate_formats(
    calls: DataFrame,
    methods: DataFrame,
    parameter: str = "format",
    zero_refuses: bool = False,
) -> DataFrame:
    """Select the supported media type that best matches each call's `accept_header`.

    The offered types are the enum values of the method's `parameter`. Each is matched to its most specific
    media range and ranked by fitness, then quality, with ties going to the later offer. With `zero_refuses`,
    q=0 excludes an offer instead of being treated as 1. Calls with no match get `best_type` '', `fitness` -1
    and `quality` 0.
    """

    def parse_offer(media_type: Column) -> Column:
        return struct(
            media_type.alias("media_type"), mime.parse_range(media_type).alias("parsed")
        )

    media_types = try_element_at("parameters", lit(parameter)).enum
    offers = methods.select(
        "method_id",
        with_pushdown_barrier(transform(media_types, parse_offer)).alias("offers"),
    ).where("offers IS NOT NULL")
    media_ranges = transform(
        split("accept_header", ","),
        lambda media_range: mime.parse_range(media_range, zero_refuses),
    )

    def select_best_offer(accepted_ranges: Column) -> Column:
        def score_offer(offer: Column, position: Column) -> Column:
            def match_range(media_range: Column, index: Column) -> Column:
                fitness = mime.fitness(offer.parsed, media_range)
                return struct(
                    fitness.alias("fitness"),
                    -index,
                    media_range.quality.alias("quality"),
                )

            def build_score(best_match: Column) -> Column:
                fields = (
                    best_match.fitness.alias("fitness"),
                    best_match.quality.alias("quality"),
                    position.alias("position"),
                )
                is_match = best_match.fitness.isNotNull() & (best_match.quality > 0)
                return when(
                    is_match, struct(*fields, offer.media_type.alias("media_type"))
                )

            return let(array_max(transform(accepted_ranges, match_range)), build_score)

        return array_max(transform("offers", score_offer))

    calls_with_offers = lookup_join(
        calls.where("accept_header IS NOT NULL"), offers, ["method_id"], "inner"
    )
    return calls_with_offers.select(
        "call_id",
        with_pushdown_barrier(
            let(array_compact(media_ranges), select_best_offer)
        ).alias("best"),
    ).selectExpr(
        "call_id",
        "coalesce(best.media_type, '') AS best_type",
        "coalesce(best.fitness, -1) AS fitness",
        "coalesce(best.quality, 0) AS quality",
    )
