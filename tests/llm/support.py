"""Helpers for building small test corpora. All texts are synthetic."""

import os
import random
from collections.abc import Iterable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import frame

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "One  TWO\x0bthree",
    "Ünï\u00a0cödé İ 漢字 🙂 \x00 \x1c x",
    "... 123 !!!",
]
SYLLABLES = {
    "aa": "ka ki ku na ni nu ma mi ta to ri ro".split(),
    "bb": "sch ung ver heit ein ach lich ber pf tz".split(),
    "cc": "ла ни ко ст пр ов ен то ра де".split(),
    "dd": "θα λο πη σε φι μυ γω δε ξι ρα".split(),
}


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return frame(spark, "doc_id long, text string", rows).repartition(3)


def with_conflicting_columns(df: DataFrame, *col_names: str) -> DataFrame:
    return df.withColumns({name: F.lit("other") for name in col_names})


def words(seed: int, count: int, language: str = "aa") -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def generate_text(seed: int, count: int, language: str = "aa") -> str:
    return " ".join(words(seed, count, language))


def tokenizer_path(name: str) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            components[left] |= components[right]
            components.update(dict.fromkeys(components[right], components[left]))
    return {node: min(component) for node, component in components.items()}
