import pytest

from pyspark.sql import DataFrame

# Made up for the tests: word stock for texts without meaning.
STOCK = ("river stone lamp window garden paper silver morning cloud bridge orchard engine harbor "
         "letter mountain signal copper velvet thunder basket").split()


@pytest.fixture
def table(spark):
    """Build a table from rows, with a type string that also works for none."""
    def build(rows, schema) -> DataFrame:
        return spark.createDataFrame(rows, schema)
    return build
