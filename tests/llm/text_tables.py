"""Small tables for the text operators."""

import pytest


@pytest.fixture
def table(spark):
    """Builds a DataFrame from rows and a schema string, over a few partitions."""

    def build(rows, schema, partitions=3):
        return spark.createDataFrame(rows, schema).repartition(partitions)

    return build


@pytest.fixture(scope="session")
def words():
    """Made-up sentences: ``words(seed, n)`` gives n words that depend on the seed."""
    import random

    def text(seed, n, per_line=12):
        rng = random.Random(seed)
        out = ["".join(rng.choices("abcdefghijklmnop", k=rng.randint(2, 8))) for _ in range(n)]
        return "\n".join(" ".join(out[i : i + per_line]) for i in range(0, n, per_line))

    return text
