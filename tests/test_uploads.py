"""Uploads with many lines. Names are made up for the test."""

from floranorm.sources.uploads import parse_uploads


def test_lines_of_an_upload_do_not_carry_the_whole_file(spark):
    upload = spark.createDataFrame([(1, b"id;name\n1;Rosa alba\n2;Carex\n", "UTF-8")], "upload_id int, content binary, declared_encoding string")
    parsed = parse_uploads(upload)
    assert [(r.line_no, r.header, r.fields) for r in parsed.orderBy("line_no").collect()] == [
        (1, ["id", "name"], ["1", "Rosa alba"]),
        (2, ["id", "name"], ["2", "Carex"]),
    ]
    plan = parsed._jdf.queryExecution().optimizedPlan().toString()
    assert "_lines" not in plan.split("Generate")[0]
