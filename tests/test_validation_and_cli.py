"""Every broken rule is quarantined; the command line writes results."""

import os
import tempfile

from memberlens.__main__ import main
from memberlens.operators.validation import BROKEN_RULES_SQL
from memberlens.plans.warehouse import validate_sources
from tests.oracle import assert_same


def test_quarantine_has_a_row_per_broken_rule(spark, odd):
    assert_same(validate_sources(spark, odd), odd, BROKEN_RULES_SQL)


def test_command_line_writes_a_new_folder(spark, sf001):
    out = os.path.join(tempfile.mkdtemp(prefix="cli-"), "funnel_rates")
    main(["reports.funnel_rates", sf001, "--out", out])
    assert spark.read.parquet(out).count() == 6
