"""Tags: (name, value, type) clauses over profile columns, turned into boolean Columns.

Types:

* ``match`` - the column equals the value, read in the column's own type.
  On a text column, ``match 'null'`` also holds where the column is NULL.
* ``notMatch`` - excludes the members ``match`` with the same value selects.
* ``rangeBoth`` (``'lo-hi'`` or a ``(lo, hi)`` pair), ``rangeGte``, ``rangeLte``:
  inclusive bounds on numbers and dates (``yyyy-MM-dd``).
* ``exists`` - the column has a value; an array needs at least one element.

On an array column a clause holds when one element satisfies it, with both
bounds of ``rangeBoth`` on the same element. Every tag is checked against the
profile's schema before any data is read, so a bad request fails fast.
"""

from __future__ import annotations

import datetime as dt
import re
from dataclasses import dataclass
from decimal import Decimal, InvalidOperation
from typing import Any, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from memberlens.schemas import CAMEL_NAMES

TAG_TYPES = ("match", "notMatch", "rangeBoth", "rangeGte", "rangeLte", "exists")


class TagError(ValueError):
    """A tag names an unknown column or type, or carries a value the column can't hold."""


@dataclass(frozen=True)
class Tag:
    name: str
    value: Any
    type: str

    @classmethod
    def of(cls, t) -> "Tag":
        if isinstance(t, Tag):
            return t
        if isinstance(t, dict):
            return cls(t["name"], t.get("value"), t["type"])
        if hasattr(t, "asDict"):
            d = t.asDict()
            return cls(d["name"], d.get("value"), d["type"])
        if isinstance(t, str) or len(t) != 3:
            raise TagError(f"a tag needs a name, a value and a type, not {t!r}")
        return cls(*t)

    @property
    def positive(self) -> bool:
        return self.type != "notMatch"


def resolve_column(schema: T.StructType, name: str) -> tuple[str, T.DataType]:
    """The profile column a tag names, by its own name or its camelCase name; exact case."""
    fields = {f.name: f.dataType for f in schema.fields}
    column = name if name in fields else CAMEL_NAMES.get(name)
    if column is None or column not in fields:
        raise TagError(f"unknown column {name!r}")
    return column, fields[column]


def _scalar(value: Any, dtype: T.DataType, name: str) -> Any:
    """Read a tag value in the column's type, raising TagError when it can't be read."""
    try:
        if isinstance(dtype, (T.LongType, T.IntegerType)):
            if isinstance(value, bool):
                raise ValueError
            if isinstance(value, str) and not re.fullmatch(r"\s*-?\d+\s*", value):
                raise ValueError
            bits = 64 if isinstance(dtype, T.LongType) else 32
            if not -(1 << bits - 1) <= int(value) < 1 << bits - 1:
                raise ValueError
            return int(value)
        if isinstance(dtype, T.DecimalType):
            if isinstance(value, float):
                value = repr(value)
            d = Decimal(str(value).strip())
            if not d.is_finite() or abs(d.adjusted()) > 18 or len(d.as_tuple().digits) > 19:
                raise ValueError
            return Decimal(f"{d:f}")
        if isinstance(dtype, T.DateType):
            if isinstance(value, dt.date):
                return value
            if not re.fullmatch(r"\d{4}-\d{2}-\d{2}", str(value)):
                raise ValueError
            return dt.date.fromisoformat(str(value))
        if isinstance(dtype, T.StringType):
            if value is None:
                raise ValueError
            return str(value)
    except (ValueError, TypeError, InvalidOperation) as exc:
        raise TagError(f"value {value!r} can't be read for column {name!r}") from exc
    raise TagError(f"column {name!r} of type {dtype.simpleString()} can't be tagged")


_NUM = r"-?\d+(?:\.\d+)?"
_DAY = r"\d{4}-\d{2}-\d{2}"


def _bounds(value: Any, dtype: T.DataType, name: str) -> tuple[Any, Any]:
    if isinstance(value, (tuple, list)) and len(value) == 2:
        lo, hi = value
    elif isinstance(value, str):
        pattern = _DAY if isinstance(dtype, T.DateType) else _NUM
        m = re.fullmatch(rf"\s*({pattern})\s*-\s*({pattern})\s*", value)
        if not m:
            raise TagError(f"range {value!r} for column {name!r} is not 'lo-hi'")
        lo, hi = m.group(1), m.group(2)
    else:
        raise TagError(f"range {value!r} for column {name!r} is not 'lo-hi'")
    return _scalar(lo, dtype, name), _scalar(hi, dtype, name)


def _element_test(tag: Tag, dtype: T.DataType, name: str):
    """A function from an element Column to the clause's boolean Column.

    Amounts are compared with the value as given, not rounded to the column's scale.
    """
    kind = tag.type
    literal = lambda v: F.lit(v) if isinstance(dtype, T.DecimalType) else F.lit(v).cast(dtype)
    if kind.startswith("range") and isinstance(dtype, T.StringType):
        raise TagError(f"range on text column {name!r}")
    if kind in ("match", "notMatch"):
        v = _scalar(tag.value, dtype, name)
        return lambda x: x == literal(v)
    if kind == "rangeBoth":
        lo, hi = _bounds(tag.value, dtype, name)
        return lambda x: (x >= literal(lo)) & (x <= literal(hi))
    if kind == "rangeGte":
        v = _scalar(tag.value, dtype, name)
        return lambda x: x >= literal(v)
    if kind == "rangeLte":
        v = _scalar(tag.value, dtype, name)
        return lambda x: x <= literal(v)
    if kind == "exists":
        return lambda x: x.isNotNull()
    raise TagError(f"unknown tag type {kind!r}")


def match_column(tag: Tag, schema: T.StructType, as_match: bool = False) -> Column:
    """The clause as a Column; NULL where the column is NULL, except as noted above.

    ``as_match`` evaluates a ``notMatch`` tag as the ``match`` it negates.
    """
    if tag.type not in TAG_TYPES:
        raise TagError(f"unknown tag type {tag.type!r}")
    name, dtype = resolve_column(schema, tag.name)
    col = F.col(name)
    if isinstance(dtype, T.ArrayType):
        test = _element_test(tag, dtype.elementType, name)
        if tag.type in ("match", "notMatch"):
            v = _scalar(tag.value, dtype.elementType, name)
            return F.array_contains(col, F.lit(v).cast(dtype.elementType))
        return F.exists(col, test)
    if isinstance(dtype, T.StringType) and tag.type in ("match", "notMatch") and tag.value == "null":
        return col.isNull() | (col == F.lit("null"))
    return _element_test(tag, dtype, name)(col)


def validate(tags: Iterable, schema: T.StructType) -> list[Tag]:
    """Parse and check every tag against ``schema``; raises TagError on the first bad one."""
    parsed = [Tag.of(t) for t in tags]
    for t in parsed:
        match_column(t, schema)
    return parsed


def any_positive_no_excluded(tags: Iterable, schema: T.StructType) -> Column:
    """Some positive tag holds (or there is none) and no notMatch tag's value matches."""
    parsed = validate(tags, schema)
    positives = [match_column(t, schema) for t in parsed if t.positive]
    excluded = [match_column(t, schema) for t in parsed if not t.positive]
    cond = F.lit(True)
    if positives:
        cond = positives[0]
        for p in positives[1:]:
            cond = cond | p
    for x in excluded:
        cond = cond & ~F.coalesce(x, F.lit(False))
    return cond


def every_tag(tags: Iterable, schema: T.StructType) -> Column:
    """Every tag holds; a notMatch tag holds exactly when its match does not."""
    cond = F.lit(True)
    for t in validate(tags, schema):
        p = F.coalesce(match_column(t, schema), F.lit(False))
        cond = cond & (p if t.positive else ~p)
    return cond


def matched_count(tags: Iterable, schema: T.StructType) -> Column:
    """How many of the positive tags hold."""
    total = F.lit(0)
    for t in validate(tags, schema):
        if t.positive:
            total = total + F.when(match_column(t, schema), 1).otherwise(0)
    return total.cast("int")
