import pytest


@pytest.fixture(autouse=True, scope="module")
def few_partitions(spark):
    """Reduce shuffle partitions: the test corpora are tiny, and these operators start a Python worker per task."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
