"""Browser and operating-system labels from a user-agent string.

The labels are the grouping keys of the client reports, so the rules are
kept exactly, rough as they are.  With ``U`` the upper-cased agent:

* ``inner`` is ``U`` from just after its first '(' (from the start when
  there is none) to just before its first ')', less one more character;
  ``parts`` is ``inner`` split on ';' after trailing ';' are stripped.
* ``words`` is ``U`` split on single spaces after trailing spaces are
  stripped.
* The first matching rule gives (browser, os), zero-based:

  1. contains MSIE: parts[1], parts[2]
  2. FIREFOX and not NAVIGATOR: last word, parts[2]
  3. OPERA: first word, parts[0]
  4. SAFARI and not CHROME: last word, parts[2]
  5. CHROME: second-last word, parts[2]
  6. NAVIGATOR: last word, parts[2]
  7. otherwise: Other, Other

Both values are trimmed.  A missing ')', nothing between the start and
that ')', or a needed part or word that does not exist turns *both* values
into ``Other``.  Everything is one native expression: no Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

OTHER = "Other"


def agent_rule(upper: Column) -> Column:
    """``struct<_parts, _words, _rule>`` of an upper-cased agent; without an inner part rule 7 applies."""
    open_at = F.instr(upper, "(")
    close_at = F.instr(upper, ")")
    has_inner = F.coalesce(close_at > open_at + F.lit(1), F.lit(False))
    inner = F.substring(upper, open_at + F.lit(1), close_at - open_at - F.lit(2))
    rule = (
        F.when(~has_inner, 7)
        .when(upper.contains("MSIE"), 1)
        .when(upper.contains("FIREFOX") & ~upper.contains("NAVIGATOR"), 2)
        .when(upper.contains("OPERA"), 3)
        .when(upper.contains("SAFARI") & ~upper.contains("CHROME"), 4)
        .when(upper.contains("CHROME"), 5)
        .when(upper.contains("NAVIGATOR"), 6)
        .otherwise(7)
    )
    return F.struct(
        F.split(F.rtrim(inner, F.lit(";")), ";").alias("_parts"),
        F.split(F.rtrim(upper), " ").alias("_words"),
        rule.alias("_rule"),
    )


def rule_labels(parts: Column, words: Column, rule: Column) -> Column:
    """``struct<browser, os>`` that the rule takes from the parts and words."""
    n_words = F.size(words)
    browser = (
        F.when(rule == 1, F.get(parts, 1))
        .when(rule == 3, F.get(words, 0))
        .when(rule == 5, F.get(words, n_words - F.lit(2)))
        .when(rule != 7, F.get(words, n_words - F.lit(1)))
    )
    os = F.when(rule == 3, F.get(parts, 0)).when(rule != 7, F.get(parts, 2))
    known = browser.isNotNull() & os.isNotNull()
    return F.struct(
        F.when(known, F.trim(browser)).otherwise(F.lit(OTHER)).alias("browser"),
        F.when(known, F.trim(os)).otherwise(F.lit(OTHER)).alias("os"),
    )


def client_labels(agent: Column) -> Column:
    """``struct<browser, os>`` for a user-agent column.

    For many rows ``operators.enrich.add_client`` is faster: it computes each step once.
    """
    found = agent_rule(F.upper(agent))
    return rule_labels(*(found.getField(name) for name in ("_parts", "_words", "_rule")))
