"""Hash-aggregation forms of arg-max and of the largest grade text, against brute force."""
from pyspark.sql import types as T

from campusflow.functions.aggregates import arg_max_nulls_first

INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def _brute_arg_max(rows):
    """Largest ``by`` (NULL above all), ties to the smallest value, NULL value last."""
    def rank(r):
        value, by = r
        return (by is None, by if by is not None else 0,
                value is not None, -value if value is not None else 0)
    return max(rows, key=rank)[0]


def test_arg_max_matches_brute_force(spark):
    groups = {
        1: [(3, 10), (1, 10), (2, 9)],                  # tie on by: smallest value
        2: [(5, None), (1, 100)],                       # NULL by ranks first
        3: [(7, None), (4, None)],                      # tie among NULL by
        4: [(None, 50), (2, 50), (9, 1)],               # NULL value loses the tie
        5: [(None, 8)],                                 # only a NULL value
        6: [(INT_MIN, INT_MAX), (INT_MAX, INT_MAX)],    # extremes of the int range
        7: [(INT_MAX, INT_MIN), (0, INT_MIN)],
        8: [(-4, -1), (-5, -1), (6, -2)],
    }
    rows = [(g, v, b) for g, rs in groups.items() for v, b in rs]
    schema = T.StructType([T.StructField("g", T.IntegerType()),
                           T.StructField("v", T.IntegerType()),
                           T.StructField("b", T.IntegerType())])
    df = spark.createDataFrame(rows, schema).repartition(3)
    got = {r["g"]: r["x"] for r in
           df.groupBy("g").agg(arg_max_nulls_first("v", "b").alias("x")).collect()}
    assert got == {g: _brute_arg_max(rs) for g, rs in groups.items()}


def _brute_grade(texts):
    present = [t for t in texts if t is not None]
    if not present:
        return None
    top = max(present)
    return top if top in ("2", "3", "4", "5") else None
