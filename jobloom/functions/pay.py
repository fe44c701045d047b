"""Parse pay from platform compensation fields and job descriptions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    lit,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    when,
)

from jobloom.schemas import UNKNOWN_COMPENSATION

_AMOUNT = r"([0-9]++(?:,[0-9]{3})*+(?:\.[0-9]++)?+[Kk]?+)"
_RANGE = rf"([$€£]){_AMOUNT} ?(?:-|–|to) ?\1{_AMOUNT}( per hour|/hr)?"


def stated_pay(compensation: Column) -> Column:
    """Cast compensation to int if it consists of 1 to 9 digits, else `UNKNOWN_COMPENSATION`."""
    is_number = compensation.rlike(r"\A[0-9]{1,9}\z")
    return when(is_number, compensation.try_cast("int")).otherwise(UNKNOWN_COMPENSATION)


def extract_pay_range(clean_text: Column) -> Column:
    """Return the first pay range, such as '$90K - $120K' or '$20 to $25 per hour'; '' if none."""
    return regexp_extract(clean_text, _RANGE, 0)


def parse_pay_range(range_text: Column) -> list[Column]:
    """Parse an `extract_pay_range` result into currency, pay_from, pay_to and pay_period."""

    def parse_amount(group: int) -> Column:
        digits = replace(regexp_extract(range_text, _RANGE, group), lit(","))
        return regexp_replace(digits, "[Kk]", "e3").try_cast("double")

    is_hourly = regexp_extract(range_text, _RANGE, 4) != ""
    return [
        substring(range_text, 1, 1).alias("currency"),
        parse_amount(2).alias("pay_from"),
        parse_amount(3).alias("pay_to"),
        when(is_hourly, "hour").otherwise("year").alias("pay_period"),
    ]
