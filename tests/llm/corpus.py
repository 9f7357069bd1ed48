"""Small test corpora and pure-Python reference implementations of the operators. All texts are synthetic."""

import random
import re
from collections.abc import Callable, Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from puddlecast.llm.tokens import resolve_tokenizer_path
from puddlecast.sources.tables import create_small_dataframe

# Column names that the operators use internally.
COLLIDING_COLUMN_NAMES = (
    "_key _range anchor before block component_id count digest epoch features found kept key language length n_links "
    "n_words node offset origin position root row row_id score section shard size start taken text_hash times vector"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    " two  Words\n",
    "É é\u00a0x\u2003y\x85z \x1c\x00 İß ΟΔΟΣ e\u0301. 💧💧 漢字かな",
    "12345 67.89 !!! ...",
    "it's <|endoftext|> they'll\n\n  go,on.\r\n",
]


def generate_text(
    seed: int, n_words: int, syllables: str = "ba ko mi ren tu sha el on dri ap"
) -> str:
    rng = random.Random(seed)
    syllable_list = syllables.split()
    words = (
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def with_colliding_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit("clash")
            for name in COLLIDING_COLUMN_NAMES
            if name not in df.columns
        }
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text[, lang[, source]])`` rows, adding columns with colliding names."""
    padded = [(*row, None, None)[:4] for row in rows]
    return with_colliding_columns(
        create_small_dataframe(
            spark, padded, "doc_id bigint, text string, lang string, source string"
        )
    )


def make_edge_case_rows(first_id: int = 1000, long_words: int = 60_000) -> list[tuple]:
    """Return the edge-case texts, a very long text, a duplicate row, an id with two texts, and a null id."""
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, generate_text(99, long_words), generate_text(98, 70)],
            first_id,
        )
    )
    return [
        *rows,
        rows[-1],
        (rows[-1][0], generate_text(97, 70)),
        (None, generate_text(96, 70)),
    ]


def split_words(text: str | None, lower: bool = False) -> list[str]:
    return re.findall(
        r"[^\x20\x09-\x0D]+",
        (text or "").encode().lower().decode() if lower else text or "",
    )


def reference_token_ids(text: str | None, name: str) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


@cache
def _tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_connected_components(
    ids: Sequence[int | None], is_linked: Callable[[int, int], bool]
) -> list[tuple[int | None, int]]:
    """Return each row's component id (the lowest reachable id) and degree, by comparing all pairs."""
    indices, result = range(len(ids)), []
    adjacency = [{j for j in indices if j != i and is_linked(i, j)} for i in indices]
    for i, neighbours in enumerate(adjacency):
        visited, frontier = {i}, neighbours
        while frontier:
            visited |= frontier
            frontier = set().union(*(adjacency[node] for node in frontier)) - visited
        result.append(
            (
                min(
                    (ids[node] for node in visited if ids[node] is not None),
                    default=None,
                ),
                len(neighbours),
            )
        )
    return result
