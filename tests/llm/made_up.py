"""Small test corpora. All text, including the toxic word and the malformed markup, is synthetic."""

import math
import random

import pyarrow as pa
import pyarrow.parquet as pq

SCHEMAS = {
    "documents": {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    },
    "labels": {"doc_id": "int64", "quality": "int32", "toxic": "int32"},
    "pages": {"page_id": "int64", "url": "string", "html": "string"},
    "embeddings": {"vec_id": "int64", "embedding": pa.list_(pa.float32())},
}
SYLLABLES = {
    "aa": "ka lo mi nu ta ve so ri pa".split(),
    "bb": "sch ünd gör ßt wäl zer bru eich".split(),
}
TOXIC_WORD = "blorghead"
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "1234 …",
    "é",
    "one",
    "One",
    "a\x0bb\x0cc\x1cd\xa0e",
    "😀▁\0 <s>",
    "x\n\n \nx\r\nx\nx",
]


def prose(seed, n_words=80, lang="aa"):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(n_words)
    )


def apply_random_edits(text, seed, n_edits):
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = prose(rng.random(), 1)
    return " ".join(words)


def make_spam_text(seed):
    return prose(seed).upper().replace(" ", "$$$ ")


def make_edge_case_tables():
    shared_passage = prose("shared", 60, "bb")
    texts = [prose(n, 30 + 3 * n, "bb" if n % 3 == 0 else "aa") for n in range(45)]
    texts += [
        f"{prose(n + 100, 20)} {TOXIC_WORD} {prose(n + 200, 20)}" for n in range(15)
    ] + [make_spam_text(n) for n in range(15)]
    texts += [
        texts[5],
        texts[5].upper(),
        apply_random_edits(texts[40], 1, 2),
        f"{texts[1]}\n{shared_passage}",
        f"{shared_passage}ä{texts[2]}",
    ]
    texts += EDGE_CASE_TEXTS * 2 + ["ab " * 400, prose("long", 90_000), "z" * 3000]
    documents = [
        {
            "doc_id": 3 * n - 7,
            "text": text,
            "lang": None if n % 11 == 10 else "bb" if "ü" in (text or "") else "aa",
            "source": (
                (None, "web", "web", "web", "Wiki", "", "😀", "￮")[n % 8]
                if n
                else "tiny"
            ),
            "n_chars": len(text) if text and n % 7 else None,
        }
        for n, text in enumerate(texts)
    ]
    labels = [
        {
            "doc_id": row["doc_id"],
            "quality": int("$" not in row["text"]),
            "toxic": int(TOXIC_WORD in row["text"]),
        }
        for row in documents[:75]
        if row["doc_id"] % 5
    ]
    rng = random.Random(1)
    vectors = [[rng.gauss(0, 1) for _ in range(4)] for _ in range(40)] + [
        [1, 2, 3, 4]
    ] * 9
    vectors += [
        None,
        [],
        [0, 0, 0, 0],
        [1, None, 1, 1],
        [1, math.nan, 1, 1],
        [1, math.inf, 1, 1],
        [1, 2],
    ]
    markup = [
        None,
        "",
        "<",
        "<p>a &amp; b<p>c",
        "<script>x",
        '<a href="',
        "<div>" * 5000 + "deep",
        "<p>é</p>" * 3000,
    ]
    urls = [None, "", "not a url", "http://h.example/a", "http://h.example/a"]
    return {
        "documents": documents,
        "labels": [
            *labels,
            {"doc_id": 5, "quality": None, "toxic": None},
            {"doc_id": 10**9, "quality": 1, "toxic": 1},
        ],
        "pages": [
            {"page_id": n, "url": urls[n % 5], "html": markup[n % 8]} for n in range(40)
        ],
        "embeddings": [
            {"vec_id": 25 * n, "embedding": vector}
            for n, vector in enumerate(vectors * 2)
        ],
    }


def write_tables(output_dir, tables):
    for name, rows in tables.items():
        pq.write_table(
            pa.Table.from_pylist(rows, pa.schema(SCHEMAS[name].items())),
            f"{output_dir}/{name}.parquet",
        )
