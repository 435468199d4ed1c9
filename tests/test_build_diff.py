"""Two small builds compared on rows worked out by hand."""

from farebox.plans.build_diff import COMPARED, changed_values, mart_build_diff


def test_differences_by_hand(spark, tmp_path):
    build = lambda *rows: spark.createDataFrame([(k, n) for k, n, _ in rows], "id long, name string").join(
        spark.createDataFrame([(k, a) for k, _, a in rows], "id long, a string"), "id"
    ).selectExpr("id", "name", "cast(a as decimal(38,9)) amount")
    old = build((1, "a", "1.0"), (2, None, "2"), (3, "c", None), (4, "D", "4"), (5, "e", "5"))
    new = build((1, "a", "1.00"), (2, "b", "2"), (3, "c", None), (4, "d", "4.5"), (6, "f", "6"), (7, "g", "7"))
    found = sorted(map(tuple, changed_values(old, new).collect()))
    assert found == [(2, "name", None, "b"), (4, "amount", "4.000000000", "4.500000000"), (4, "name", "D", "d")]

    one, two = ({name: df for name in COMPARED} for df in (old, new))
    report = lambda a, b, folder: {tuple(r)[:2]: tuple(r)[2:] for r in mart_build_diff(a, b, f"{tmp_path}/{folder}").collect()}
    there = report(one, two, "there")
    assert there == {(m, c): (4, n, 2, 1) for m in COMPARED for c, n in (("name", 2), ("amount", 1))}
    assert report(two, one, "back") == {k: (v[0], v[1], v[3], v[2]) for k, v in there.items()}
    assert all(v == (5, 0, 0, 0) for v in report(one, one, "same").values())
    stored = spark.read.parquet(f"{tmp_path}/there")
    assert stored.where("mart_name = 'dim_city'").count() == 3
