"""Quality rules run as a cascade: a text that one rule rejects is never shown to the later ones.

The cheapest order puts first the rule that rejects the most texts per second of work. Both figures are
estimated on a sample. The order changes the cost and the rule that gets the blame, never the verdict.
"""

import time
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from restframe.llm import measures as M
from restframe.llm.frames import Columns, add_computed_columns, map_texts
from restframe.llm.measures import Measure
from restframe.llm.ragged import Texts


@dataclass(frozen=True)
class Rule:
    """Rejects a text whose `measure` is below `least` or above `most`; with `per`, these are percent of that."""

    name: str
    measure: Measure
    per: Measure | None = None
    least: int = 0
    most: int | None = None

    def rejects(
        self, measured: Mapping[Measure, np.ndarray | Column]
    ) -> np.ndarray | Column:
        value = 100 * measured[self.measure]
        whole = measured[self.per] if self.per else 100
        too_low = value < self.least * whole
        return too_low if self.most is None else too_low | (value > self.most * whole)


BASE_RULES = (
    Rule("too_short", M.n_words, least=50),
    Rule("repeated_phrases", M.n_repeat_words, per=M.n_words, most=50),
)
PROSE_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", M.word_chars, per=M.n_words, least=300, most=1500),
    Rule("symbols", M.n_symbols, per=M.n_words, most=10),
    Rule("shouting", M.n_capitals, per=M.word_chars, most=40),
    Rule("few_letters", M.n_letterless_words, per=M.n_words, most=30),
    Rule("one_word_dominates", M.top_word_count, per=M.n_words, most=30),
    Rule("repeated_lines", M.n_dup_lines, per=M.n_lines, most=50),
    Rule("bullet_list", M.n_bullet_lines, per=M.n_lines, most=90),
    Rule("teasers", M.n_cut_lines, per=M.n_lines, most=50),
)


@dataclass(frozen=True)
class Estimate:
    """The share of sampled texts that a rule rejects, and the processor seconds it takes per text."""

    rule: Rule
    selectivity: float
    cost: float

    @property
    def rejections_per_second(self) -> float:
        return self.selectivity / max(self.cost, 1e-12)


class _Measured(dict):
    """The measures of some texts, each taken when it is first asked for."""

    def __init__(self, texts: Texts, known: dict[Measure, np.ndarray]):
        super().__init__(known)
        self.texts = texts

    def __missing__(self, measure: Measure) -> np.ndarray:
        return self.setdefault(measure, measure(self.texts))

    def filter(self, wanted: np.ndarray) -> "_Measured":
        return _Measured(
            self.texts.filter(wanted),
            {measure: values[wanted] for measure, values in self.items()},
        )


def estimate_rules(
    docs: DataFrame,
    rules: Sequence[Rule],
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
    seed: int = 0,
) -> list[Estimate]:
    """Try every rule on about `sample_rows` texts, on the executors, and list the best buy first.

    Measures in `report` are taken of every text anyway, so they cost a rule nothing. Ties, as in an empty
    table, keep the order given.
    """

    def try_rules(parts: Iterator[tuple]) -> Iterator[Columns]:
        for (texts,) in parts:
            reported = {measure: measure(texts) for measure in report}
            for place, rule in enumerate(rules):
                fresh = _Measured(Texts(texts.data, texts.offsets), reported)
                began = time.process_time()
                rejected = rule.rejects(fresh).sum()
                yield [place], [len(texts)], [rejected], [time.process_time() - began]

    sample = docs.select("text").sample(
        min(sample_rows / max(docs.count(), 1), 1.0), seed
    )
    trials = map_texts(
        sample, try_rules, "place int, texts bigint, rejected bigint, seconds double"
    )
    totals = trials.groupBy("place").sum("texts", "rejected", "seconds").collect()
    figures = {
        place: (rejected / texts, seconds / texts)
        for place, texts, rejected, seconds in totals
    }
    estimates = [
        Estimate(rule, *figures.get(place, (0.0, 0.0)))
        for place, rule in enumerate(rules)
    ]
    return sorted(estimates, key=lambda estimate: -estimate.rejections_per_second)


def apply_cascade(
    docs: DataFrame, rules: Sequence[Rule], report: Sequence[Measure] = ()
) -> DataFrame:
    """Add `kept`, the first of `rules` to reject the `text` as `rejected_by`, and a column per reported measure."""
    names = pa.array([*(rule.name for rule in rules), None], pa.string())

    def judge(texts: Texts) -> Columns:
        reported = {measure: measure(texts) for measure in report}
        verdicts = np.full(len(texts), len(rules))
        alive = np.arange(len(texts))
        survivors = _Measured(texts, reported)
        for place, rule in enumerate(rules):
            if len(alive) and (rejected := rule.rejects(survivors)).any():
                verdicts[alive[rejected]] = place
                alive = alive[~rejected]
                survivors = survivors.filter(~rejected)
        return *reported.values(), verdicts == len(rules), names.take(verdicts)

    fields = [
        *(f"{measure.__name__} bigint" for measure in report),
        "kept boolean",
        "rejected_by string",
    ]
    return add_computed_columns(docs, [col("text")], judge, ", ".join(fields))


def check_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = PROSE_RULES,
    report: Sequence[Measure] = (),
    sample_rows: int = 2000,
) -> DataFrame:
    """Run `apply_cascade` over every whole `text`, in the order that `estimate_rules` finds cheapest.

    A null text is an empty one: its measures are 0. Every row is judged on its own, repeated ones too, and
    a value exactly on a limit passes. The added columns replace any of the same name. Nothing is shuffled.
    """
    ordered = [
        estimate.rule for estimate in estimate_rules(docs, rules, report, sample_rows)
    ]
    return apply_cascade(docs, ordered, report)
