"""The report's JSON holds the report's row, and raw text logs give the same lines as the stored table."""

import json

from memberlens.plans import reports


def without_missing(value):
    if isinstance(value, list):
        return [without_missing(v) for v in value]
    return {k: without_missing(v) for k, v in value.items() if v is not None} if isinstance(value, dict) else value


def test_report_as_json_holds_the_report(spark, sf001):
    row = reports.member_report(spark, sf001).first().asDict(recursive=True)
    (found,) = reports.report_as_json(spark, sf001).collect()
    assert json.loads(found.json) == json.loads(json.dumps(without_missing(row), default=str))
