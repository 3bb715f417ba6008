"""Small synthetic test corpora, with text generated from random syllables."""

from __future__ import annotations

import random
from collections.abc import Iterable, Mapping, Sequence
from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tests.builders import make_df

SYLLABLES = {
    "north": "ka ro mi tu len sor vai ke nu pol har ist".split(),
    "south": "bé za quo ñi dra fé lu cha gé xo ple ou".split(),
    "east": "да ро ми ту лен сор вай ке ну пол жар ист".split(),
    "west": "wy th gh sch aw ee ck oo ph wr ey qx".split(),
}

# Names that collide with columns the operators use internally.
CONFLICTING_COLUMNS = "id block bucket count size start end text2 tokens lines row root group score label part ids a.b".split()

Row = tuple[int | None, str | None]


def words(count: int, seed: object, language: str = "north") -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(count: int, seed: object, language: str = "north") -> str:
    return " ".join(words(count, seed, language))


def replace_words(text: str, num_edits: int, seed: object) -> str:
    """Replace ``num_edits`` randomly chosen words in the text."""
    tokens = text.split(" ")
    for i, word in zip(
        random.Random(str(seed)).sample(range(len(tokens)), num_edits),
        words(num_edits, seed, "west"),
    ):
        tokens[i] = word
    return " ".join(tokens)


EDGE_CASE_ROWS: list[Row] = [
    (-(2**63), None),
    (-7, ""),
    (9001, " \t\n\n\r "),
    (9002, "x"),
    (9003, "Ünï cödé 字 😀 é \x00 \x1c\x85 <|endoftext|> don't"),
    (9004, generate_text(30_000, "very long")),
    (9005, "y" * 20_000),
    (9006, generate_text(60, "repeated row")),
    (9006, generate_text(60, "repeated row")),
    (9007, "a " + generate_text(60, "same id")),
    (9007, "z " + generate_text(60, "other text")),
    (None, generate_text(60, "no id")),
    (2**63 - 1, generate_text(60, "repeated row")),
]


def make_documents_df(rows: Iterable[Row]) -> DataFrame:
    """Create a multi-partition (doc_id, text) DataFrame with extra columns to test for name collisions."""
    df = make_df(
        "doc_id long, text string",
        [{"doc_id": doc_id, "text": text} for doc_id, text in rows],
    )
    return df.repartition(3).select(
        "*", *(lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    )


def by_id(rows: Iterable[Row]) -> dict[int, str | None]:
    """Return texts keyed and sorted by id, dropping null ids and keeping the bytewise greatest text per id."""
    return dict(
        sorted(
            (row for row in rows if row[0] is not None),
            key=lambda row: (row[0], (row[1] or "").encode()),
        )
    )


def shingle_set(text: str | None, width: int = 5) -> set[tuple]:
    tokens = (text or "").encode().lower().split()
    return {
        tuple(tokens[start : start + width])
        for start in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def is_similar(left: set, right: set, threshold_pct: int) -> bool:
    overlap = len(left & right)
    return overlap > 0 and 100 * overlap >= threshold_pct * (
        len(left) + len(right) - overlap
    )


def brute_force_components(sets: Mapping, threshold_pct: int) -> dict:
    """Map each key to the smallest key in its connected component by comparing all pairs."""
    components = {key: key for key in sets}
    for left, right in combinations(sets, 2):
        if components[left] != components[right] and is_similar(
            sets[left], sets[right], threshold_pct
        ):
            low, high = sorted((components[left], components[right]))
            components = {
                key: low if value == high else value
                for key, value in components.items()
            }
    return components


def collect_sorted_records(
    df: DataFrame, sort_columns: Sequence[str] = ("doc_id",)
) -> list[dict]:
    return (
        df.toArrow().sort_by([(name, "ascending") for name in sort_columns]).to_pylist()
    )
