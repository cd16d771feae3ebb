from pyspark.sql import functions as F

from strata.functions.text import city_key


def test_city_key_unifies_spellings(spark):
    # Made-up city spellings: case, edge and inner spaces, composed and decomposed accents.
    rows = [("Lindqvara",), ("  LINDQVARA ",), ("lind\tqvara",), ("Zoë Falls",), ("Zoë  Falls",), ("",), ("   ",), (None,)]
    df = spark.createDataFrame(rows, "city STRING")
    got = [r[0] for r in df.select(city_key(F.col("city"))).collect()]
    assert got == ["lindqvara", "lindqvara", "lind qvara", "zoë falls", "zoë falls", None, None, None]
