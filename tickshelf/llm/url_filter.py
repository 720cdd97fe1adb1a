"""Allow or block URLs using any number of pattern rules, without cross joining rules and URLs.

A *token* is a run of alphanumeric characters. A pattern can only match a URL that contains all of
the pattern's complete tokens. Each rule is therefore indexed by whichever of them occurs in the
fewest URLs. URLs are joined to this index by token, and regexes are evaluated only for the
resulting candidates. A rule with no complete token is indexed by the empty token, which is added
to every URL.
"""

from collections.abc import Iterable
from dataclasses import astuple, dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    inline,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substr,
    when,
    zeroifnull,
)

from tickshelf.llm.frames import unique_column_name
from tickshelf.llm.text import lower_ascii, null_to_empty
from tickshelf.plans.lookups import fits_broadcast, lookup_join
from tickshelf.plans.sharing import checkpoint

ALLOW, BLOCK = "allow", "block"
RULE_SCHEMA = (
    "name string, pattern string, verdict string, priority int, match_case boolean"
)

_URL_PARTS_PATTERN = r"(?s)://([^/?#]*)([^?#]*)(.*)"


@dataclass(frozen=True)
class Rule:
    """An allow or block rule, matched against a URL without its scheme.

    Attributes:
        name: Identifies the rule in the output.
        pattern: Literal text that can match anywhere. ``*`` matches any text, and ``^`` matches a
            non-alphanumeric character or either end of the URL. A leading ``||`` anchors the
            pattern to the start of the host or of one of its parent domains.
        verdict: ``allow`` or ``block``.
        priority: The matching rule with the highest priority wins. Ties go to blocking rules,
            then to the name that sorts last.
        match_case: Whether ASCII letters match case-sensitively. Hosts are always lowercased.
    """

    name: str
    pattern: str
    verdict: str
    priority: int = 0
    match_case: bool = False

    @classmethod
    def for_site(cls, verdict: str, host: str, path: str = "/") -> Self:
        """Create a path prefix rule for a host and its subdomains. The longest match wins."""
        name = host.lower() + path
        return cls(name, f"||{name}", verdict, len(name), match_case=True)

    @classmethod
    def for_keyword(cls, verdict: str, keyword: str) -> Self:
        """Create a rule for a word or phrase anywhere in a URL. Site rules take precedence."""
        pattern = f"^{'^'.join(keyword.split())}^"
        return cls(pattern, pattern, verdict)


def create_rules_df(spark: SparkSession, rules: Iterable[Rule]) -> DataFrame:
    """Build a small rules DataFrame for ``classify_urls``. Read large rule sets from files."""
    rows = array(*(struct(*map(lit, astuple(rule))) for rule in rules))
    return spark.range(1).select(inline(rows.cast(f"array<struct<{RULE_SCHEMA}>>")))


def classify_urls(
    pages: DataFrame, rules: DataFrame, *, default: str = ALLOW
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the winning ``rule`` and its ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased. The path runs from there to ``?`` or ``#``. A URL that is null or has no ``://``
    gets an empty host and path and matches no rule. If no rule matches, ``rule`` is null and the
    verdict is ``default``. Each distinct URL is classified once, so duplicate rows get the same
    result. Other columns pass through unless they collide with an output column. URLs are
    processed in full, regardless of length. Empty input gives empty output.

    Args:
        rules: Rows of ``RULE_SCHEMA``; see ``Rule``. A rule with a null pattern never matches.
    """
    urls = checkpoint(pages.select("url").filter(col("url").contains("://")).distinct())
    normalized_url = concat(_extract_host(), _extract_url_part(2), _extract_url_part(3))
    tokens = array_distinct(array_append(_find_all(col("subject"), "[a-z0-9]+"), ""))
    url_tokens = urls.select("url", normalized_url.alias("subject")).withColumn(
        "token", explode(tokens)
    )

    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens), ["token"], "inner"
    )
    top_rule = F.max(struct("priority", "verdict", "name"))
    matched_urls = checkpoint(
        candidates.filter(regexp_like("subject", "regex"))
        .groupBy("url")
        .agg(top_rule.alias("won"))
    )

    row = struct("*").alias("row")
    rule_col = unique_column_name(pages, "won")
    joined = lookup_join(pages.select("url", row), matched_urls, ["url"])
    output_cols = {
        "host": _extract_host(),
        "path": _extract_url_part(2),
        "rule": col(rule_col)["name"],
        "verdict": coalesce(col(rule_col)["verdict"], lit(default)),
    }
    return (
        joined.select("row.*", col("won").alias(rule_col))
        .withColumns(output_cols)
        .drop(rule_col)
    )


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Return each rule with its ``regex``, keyed by its least frequent ``token`` across URLs."""
    pattern = col("pattern")
    # Skip tokens at an unanchored end or next to a wildcard, where the URL's token may be longer.
    full_tokens = _find_all(pattern, "(?<=[^a-z0-9*])[a-z0-9]++(?=[^*])")
    rule_tokens = checkpoint(
        rules.filter(pattern.isNotNull()).select(
            *("name", "verdict", "priority"),
            _pattern_to_regex(pattern, col("match_case")).alias("regex"),
            explode_outer(array_distinct(full_tokens)).alias("token"),
        )
    ).fillna({"token": ""})

    occurrences = url_tokens.select("token")
    distinct_tokens = rule_tokens.select("token").distinct()
    if fits_broadcast(distinct_tokens):
        occurrences = occurrences.join(broadcast(distinct_tokens), "token", "left_semi")
    with_counts = lookup_join(
        rule_tokens, checkpoint(occurrences.groupBy("token").count()), ["token"]
    )
    rarest_token = min_by("token", struct(zeroifnull("count"), "token")).alias("token")
    return checkpoint(
        with_counts.groupBy("name", "verdict", "priority", "regex").agg(rarest_token)
    )


def _pattern_to_regex(pattern: Column, match_case: Column) -> Column:
    is_anchored = pattern.startswith("||")
    body = when(is_anchored, substr(pattern, lit(3))).otherwise(pattern)
    body = regexp_replace(body, r"[\\.\[\]{}()+?$|]", r"\\$0")
    body = replace(body, lit("^"), lit(r"(?:[^A-Za-z0-9]|\A|\z)"))
    return concat(
        when(match_case, "(?s)").otherwise("(?si)"),
        when(is_anchored, r"\A(?:[^/?#]*\.)?").otherwise(""),
        regexp_replace(body, r"\*+", ".*"),
    )


def _find_all(text: Column, pattern: str) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(pattern), 0)


def _extract_url_part(group_idx: int) -> Column:
    return regexp_extract(null_to_empty("url"), _URL_PARTS_PATTERN, group_idx)


def _extract_host() -> Column:
    return lower_ascii(_extract_url_part(1))
