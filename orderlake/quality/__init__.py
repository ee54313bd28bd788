"""Declarative data-quality rules evaluated as Spark aggregates.

A suite is a list of :class:`~orderlake.quality.rules.Rule`.  All row-level
rules of any number of suites are fused into one aggregate over the table, so
validation costs one scan and, when a uniqueness rule is present, one shuffle
keyed by the checked column.  Only rule-sized results reach the driver.
"""

from orderlake.quality.rules import Rule, RULE_KINDS, UnknownRuleKind
from orderlake.quality.evaluate import evaluate_rules, RESULT_COLUMNS

__all__ = [
    "Rule",
    "RULE_KINDS",
    "UnknownRuleKind",
    "evaluate_rules",
    "RESULT_COLUMNS",
]
