"""Route predicates: overlapping, substring-based, possibly none."""

from pyspark.sql import functions as F

from clickflow.operators.routes import matched_routes, route_count

CASES = [
    (2, 4, "a=1|application=browser", ["pc_web", "pc_client"]),
    (2, 4, "application=browser|a=1", ["pc_client"]),
    (2, 5, "application=browser|application=browser", []),
    (2, 3, "application=web", ["phone_web", "client_web"]),
    (2, 1, "a=1|application=webview", ["phone_web", "phone_client"]),
    (2, 2, "a=1", ["phone_client"]),
    (1, 9, "from_application=web|application=browser", ["pc_web", "phone_web", "visit"]),
    (3, 1, "a=1", []),
]


def test_routes(spark):
    df = spark.createDataFrame(CASES, "log_type int, source int, line string, expected array<string>")
    rows = df.select("expected", matched_routes().alias("got"), route_count().alias("n")).collect()
    for r in rows:
        assert r["got"] == r["expected"]
        assert r["n"] == len(r["expected"])
