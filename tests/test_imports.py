"""Plain-text exports and logs with map props arrive whole in the declared form."""

from pyspark.sql import functions as F

from followcast.plans import imports
from followcast.plans.common import Inputs
from followcast.sources.actions import PROPS_FIELDS
from followcast.sources.text import parse_post_lines


def test_every_line_of_the_exports_is_accounted_for(spark, tmp_path):
    # Lines made up for the test, some broken on purpose.
    (tmp_path / "followers").mkdir()
    (tmp_path / "followers" / "a.txt").write_text("7\t10\t2\t5\n7\t10\t2\t5\nuser_9\t1\n\n-3\n")
    (tmp_path / "followers" / "b.txt").write_text("7\t10\t2\t5\n8\t\\N\t-1\t5\n\n")
    (tmp_path / "posts.json").write_text('{"EventId": 1, "UserId": 7}\n{"EventId": 1,  "UserId": 7}\n{"EventId": 2, "Us\n[1]\n')
    out = f"{tmp_path}/out"
    report = imports.load_raw_exports(spark, f"{tmp_path}/followers", f"{tmp_path}/posts.json", out)
    assert {tuple(r) for r in report.collect()} == {("followers", 8, 3, 2, 3), ("posts", 4, 2, 0, 2)}
    assert {r.creator_id for r in spark.read.parquet(f"{out}/followers").collect()} == {7, 8, -3}
    assert spark.read.parquet(f"{out}/posts").count() == 2
    rejected = {(r.line, r.copies) for r in spark.read.parquet(f"{out}/followers_rejected").collect()}
    assert rejected == {("user_9\t1", 1), ("", 2)}


def test_exactly_the_lines_that_are_json_objects_give_posts(spark):
    # Lines made up for the test: valid ones with odd fields, then broken ones.
    valid = {
        '{"EventId":1}': (1, None, None, None, None),
        '{"EventId":2,"UserId":"abc"}': (2, None, None, None, None),
        '{"EventId":3,"Type":13.5,"Visible":"yes"}': (3, None, None, None, None),
        ' {"EventId":4,"Tags":[{"x":"}]"}],"Visible":true} ': (4, None, None, None, True),
        '{"EventId":5,"UserId":99999999999999999999,"Type":13}': (5, None, 13, None, None),
        "{}": (None, None, None, None, None),
    }
    broken = [
        '{"EventId":9} garbage', '{"EventId":9}{"EventId":9}', '{"EventId":9},{"EventId":9}', "{'EventId':9}", '[{"EventId":9}]',
        '{"EventId":9}],[{"EventId":9}', '{"EventId":9', '{"EventId":NaN}', "null", "9", '"x"', "",
    ]
    lines = spark.createDataFrame([(x,) for x in [*valid, *broken]], "line string")
    assert sorted(map(tuple, parse_post_lines(lines).collect()), key=str) == sorted(valid.values(), key=str)
    rejected = parse_post_lines(lines, keep_malformed=True).where("malformed").collect()
    assert {r.line for r in rejected} == set(broken)


def test_lines_of_one_block_are_parsed_in_several_tasks(spark):
    """Counting posts filters them, which must not take the parsing back into the task that reads the block."""
    posts = parse_post_lines(spark.createDataFrame([('{"EventId":1}',)], "line string").coalesce(1))
    plan = posts.where("post_type = 13")._jdf.queryExecution().optimizedPlan().toString()
    # A plan is printed from its result down to its input.
    assert plan.count("from_json") == 1 and plan.index("from_json") < plan.index("Repartition")


def test_log_with_map_props_is_imported_unchanged(spark, odd, tmp_path):
    log = Inputs(spark, odd).actions()
    entries = F.array(*[F.struct(F.lit(n), F.col("props")[n].alias("value")) for n in PROPS_FIELDS])
    as_map = F.map_from_entries(F.filter(entries, lambda e: e["value"].isNotNull()))
    other = F.map_from_arrays(F.array(F.lit("Id"), F.lit("other")), F.array(F.lit("x"), F.lit("y")))
    mapped = log.withColumn("props", F.map_concat(as_map, other))
    imported = imports.import_map_log(spark, mapped, f"{tmp_path}/log")
    assert imported.columns == log.columns
    assert imported.exceptAll(log).count() == 0 and log.exceptAll(imported).count() == 0
