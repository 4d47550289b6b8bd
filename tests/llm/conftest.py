import random

import pytest

from tests.llm.support import documents, read_texts
from tillwise.llm.piece_model import load_processor
from tillwise.llm.tables import PIECE_MODEL

# Synthetic fragments of addresses, numbers, credentials and license notices that combine into near-miss patterns.
TEXT_FRAGMENTS = (
    *(
        "a@b.co",
        "_d@e.f",
        "@",
        ".",
        "-",
        "+",
        "+1 (555) 010-9999",
        "10.0.0.1",
        "256",
        "007",
        "4111 1111 1111 1111",
    ),
    *(
        "token",
        "Api_Key",
        "PASSWD",
        "=",
        ": ",
        '"',
        "AKIA",
        "ABCDEFGH1234",
        "deadbeef00",
        "cc by",
        "CC-BY",
    ),
    *(
        "General Public License",
        "all rights\nreserved",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\t",
        "\r",
        "\x0b",
        "\x1c",
        "\x00",
    ),
    *(" ", "﻿", "😀", "É", "İ", "K", "#|", "x y z", "x y z "),
)


@pytest.fixture(scope="session")
def corpus_dir(spark, small_dir, tmp_path_factory):
    """Write the sample documents and benchmark, each extended with fuzzed, empty and null texts."""
    rng = random.Random(1)
    fuzzed = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(1, 60))) for _ in range(300)
    ]
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = [*read_texts(small_dir).values(), *fuzzed, None, "", " \n"]
    documents(spark, texts).write.parquet(f"{data_dir}/documents.parquet")
    items = [
        *read_texts(small_dir, "benchmark").values(),
        *fuzzed[:25],
        "x y z",
        "256",
        None,
        "...",
    ]
    spark.createDataFrame(
        enumerate(items), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return data_dir


@pytest.fixture(scope="session")
def processor():
    return load_processor(PIECE_MODEL)
