"""Rule kinds and the per-row predicates they compile to."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.parsing import normalize_text, parse_double

ROW_COUNT = "expect_table_row_count_to_be_between"
COLUMN_EXISTS = "expect_column_to_exist"
NOT_NULL = "expect_column_values_to_not_be_null"
UNIQUE = "expect_column_values_to_be_unique"
BETWEEN = "expect_column_values_to_be_between"
MATCH_REGEX = "expect_column_values_to_match_regex"
IN_SET = "expect_column_values_to_be_in_set"

RULE_KINDS = (ROW_COUNT, COLUMN_EXISTS, NOT_NULL, UNIQUE, BETWEEN, MATCH_REGEX, IN_SET)

# Kinds decided by counting violating rows in the fused aggregate.
ROW_KINDS = (NOT_NULL, BETWEEN, MATCH_REGEX, IN_SET)

# Kinds that need no per-row test.
TABLE_KINDS = (ROW_COUNT, COLUMN_EXISTS)


class UnknownRuleKind(ValueError):
    """A rule declares a kind this engine does not evaluate."""


@dataclass(frozen=True)
class Rule:
    """One declared expectation.

    Bounds are inclusive and a missing bound is open.  ``normalize`` makes an
    in-set rule compare values after the cleaning normalisation (outer
    U+0020 spaces removed, upper-cased).
    """

    rule_id: str
    kind: str
    column: str | None = None
    min_value: float | None = None
    max_value: float | None = None
    regex: str | None = None
    value_set: tuple[str, ...] | None = None
    suite: str = ""
    normalize: bool = False

    def __post_init__(self) -> None:
        if self.kind not in RULE_KINDS:
            raise UnknownRuleKind(f"rule {self.rule_id}: unknown rule kind {self.kind!r}")

    @property
    def complete(self) -> bool:
        """Whether the declaration has what its kind needs (a column, a
        pattern, a value set).  An incomplete rule fails on evaluation, like
        a rule on a missing column, without stopping the other rules."""
        if self.kind == ROW_COUNT:
            return True
        if not self.column:
            return False
        if self.kind == MATCH_REGEX:
            return self.regex is not None
        if self.kind == IN_SET:
            return self.value_set is not None
        return True

    def violation(self, data_type: str) -> Column:
        """Predicate true on a row that breaks this rule; NULL values never do
        except for the not-null rule."""
        c = F.col(f"`{self.column}`")
        if self.kind == NOT_NULL:
            return c.isNull()
        if self.kind == BETWEEN:
            x = parse_double(c) if data_type == "string" else c.cast("double")
            # Filters parse the text anew at each mention of x, so there is one per bound. NaN compares above infinity.
            inside = x <= F.lit(float("inf") if self.max_value is None else float(self.max_value))
            if self.min_value is not None:
                inside = inside & (x >= F.lit(float(self.min_value)))
            return c.isNotNull() & ~F.coalesce(inside, F.lit(False))
        if self.kind == MATCH_REGEX:
            text = c.cast("string")
            # (?d): only \n ends a line, so $ does not match before a carriage return.
            return c.isNotNull() & ~text.rlike(f"(?d){self.regex}")
        if self.kind == IN_SET:
            text = c.cast("string")
            value = normalize_text(text) if self.normalize else text
            return c.isNotNull() & ~value.isin(*self.value_set)
        raise ValueError(f"rule {self.rule_id}: {self.kind} is not a row rule")
