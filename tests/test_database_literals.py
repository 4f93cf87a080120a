"""Parameter binding of database queries (no database is needed)."""

import datetime as dt

import pytest

from reportforge.sources.database import render_query, sql_literal


def test_literals():
    assert sql_literal(None) == "NULL"
    assert sql_literal(7) == "7"
    assert sql_literal("O'Brien") == "'O''Brien'"
    assert sql_literal(dt.date(2031, 3, 14)) == "DATE '2031-03-14'"
    assert sql_literal(True) == "TRUE"


def test_render_query_binds_in_order():
    q = render_query("SELECT * FROM t WHERE a = %s AND b = %s", ("x'; DROP TABLE t; --", 3))
    assert q == "SELECT * FROM t WHERE a = 'x''; DROP TABLE t; --' AND b = 3"


def test_render_query_checks_count():
    with pytest.raises(ValueError):
        render_query("SELECT %s", ())
    with pytest.raises(ValueError):
        sql_literal(float("nan"))
