"""Allow or block pages by URL rules, using an inverted index to avoid a cross join.

A rule consists of a regex and the tokens (complete alphanumeric runs) that any matching URL must
contain. Each rule is indexed by whichever of its tokens is least frequent among the URLs. URLs are
joined to candidate rules on their tokens, and only those regexes are evaluated.

Rules are stored in a DataFrame, so a blocklist can scale to millions of entries.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from patchfirst.llm.expressions import ascii_lower
from patchfirst.llm.frames import left_join_by_key, row_key
from patchfirst.operators.lookup import lookup_join
from patchfirst.runtime.scratch import materialize

_URL_PARTS = r"://([^/?#]*)([^?#]*)([^#]*)"
_HOST_LABEL_START = r"\A(?:[^/?]*\.)?"
_SEPARATOR = r"(?:[^a-z0-9]|\A|\z)"
# Catch-all token added to every URL. Rules with no tokens are indexed under it.
_ANY_URL = ""


def build_site_rules(sites: DataFrame) -> DataFrame:
    """Build rules from ``verdict``, ``host`` and ``path`` columns. The path may be empty or null.

    A rule matches its host and all subdomains when its path is a prefix of the URL's path. The rule
    name is the host followed by the path. Rows with a null host or verdict are ignored.
    """
    path = F.coalesce("path", F.lit(""))
    name = F.concat(ascii_lower(F.col("host")), path)
    end_of_host = F.when(path == "", r"(?![^/?])").otherwise("")
    regex = F.concat(F.lit(_HOST_LABEL_START), _escape_regex(name), end_of_host)
    glob = F.when(path == "", name).otherwise(F.concat(name, F.lit("*")))
    return _build_rules(sites, name, "site", regex, glob)


def build_wildcard_rules(patterns: DataFrame) -> DataFrame:
    """Build rules from ``verdict`` and ``pattern`` columns, ignoring rows where either is null.

    A pattern can match anywhere in the host, path and query, ignoring ASCII case. ``*`` matches
    any text, and ``^`` matches a non-alphanumeric character or either end of the string. A leading
    ``||`` anchors the pattern to the start of a host label, and a trailing ``|`` to the string end.
    """

    def to_regex(part: Column) -> Column:
        return (
            F.when(part == "*", ".*")
            .when(part == "^", _SEPARATOR)
            .otherwise(_escape_regex(part))
        )

    pattern = F.col("pattern")
    body = F.regexp_replace(pattern, r"\A\|\||\|\z", "")
    has_host_anchor = pattern.startswith("||")
    has_end_anchor = pattern.endswith("|")
    regex = F.concat_ws(
        "",
        F.lit("(?is)"),
        F.when(has_host_anchor, _HOST_LABEL_START),
        F.transform(F.regexp_extract_all(body, F.lit(r"[*^]|[^*^]+"), 0), to_regex),
        F.when(has_end_anchor, r"\z"),
    )
    glob = F.concat_ws(
        "", F.when(~has_host_anchor, "*"), body, F.when(~has_end_anchor, "*")
    )
    return _build_rules(patterns, pattern, "wildcard", regex, glob)


def _escape_regex(literal: Column) -> Column:
    return F.regexp_replace(literal, r"\p{Punct}", r"\\$0")


def _build_rules(
    df: DataFrame, name: Column, kind: str, regex: Column, glob: Column
) -> DataFrame:
    """Build rule rows. Tokens next to a ``*`` in ``glob`` may be partial, so they are skipped."""
    token_regex = F.lit(r"(?<![a-z0-9*])[a-z0-9]++(?!\*)")
    return df.filter(name.isNotNull() & F.col("verdict").isNotNull()).select(
        name.alias("rule"),
        F.lit(kind).alias("rule_kind"),
        "verdict",
        regex.alias("regex"),
        F.regexp_extract_all(ascii_lower(glob), token_regex, 0).alias("tokens"),
    )


def apply_url_rules(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add ``host``, ``path``, the best matching ``rule``, its ``rule_kind`` and the ``verdict``.

    ``pages`` must have ``page_id`` and ``url`` columns. The host follows the first ``://`` and is
    ASCII-lowercased; a URL that is null or lacks ``://`` gets an empty host and path. If several
    rules match, precedence is site over wildcard, then longer over shorter, then "block" over
    "allow". If none match, the rule is null and the verdict is ``default``. Every row gets a
    verdict and keeps its other columns, including duplicates and rows with a null id.
    """
    key = row_key("page_id", "url")
    host, path, query = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _URL_PARTS, group)
        for group in (1, 2, 3)
    )
    host = ascii_lower(host)
    address_tokens = F.regexp_extract_all(
        ascii_lower(F.col("address")), F.lit("[a-z0-9]+"), 0
    )
    url_tokens = pages.select(
        key, F.concat(host, path, query).alias("address")
    ).withColumn(
        "token", F.explode(F.array_union(address_tokens, F.array(F.lit(_ANY_URL))))
    )

    candidates = lookup_join(
        url_tokens, index_rules(rules, url_tokens.select("token")), ["token"]
    )
    precedence = F.struct(
        F.col("rule_kind") == "site", F.length("rule"), "verdict", "rule", "rule_kind"
    )
    best_matches = (
        candidates.filter(F.regexp_like("address", "regex"))
        .groupBy("key")
        .agg(F.max(precedence).alias("winner"))
        .select("key", "winner.rule", "winner.rule_kind", "winner.verdict")
    )
    joined_df = left_join_by_key(
        pages.withColumns({"host": host, "path": path}), key, best_matches
    )
    return joined_df.withColumn("verdict", F.coalesce("verdict", F.lit(default)))


def index_rules(rules: DataFrame, url_tokens: DataFrame) -> DataFrame:
    """Index each rule by its least frequent ``token``, based on counts in ``url_tokens``."""
    rule_tokens = rules.withColumn("token", F.explode_outer("tokens")).fillna(
        {"token": _ANY_URL}
    )
    rule_tokens = materialize(rule_tokens.drop("tokens"))
    matched_tokens = lookup_join(
        url_tokens, rule_tokens.select("token").distinct(), ["token"]
    )
    frequencies = materialize(
        matched_tokens.groupBy("token").agg(F.count("*").alias("urls"))
    )
    sort_key = F.struct(F.coalesce("urls", F.lit(0)), -F.length("token"), "token")
    return materialize(
        lookup_join(rule_tokens, frequencies, ["token"], "left")
        .groupBy("rule", "rule_kind", "verdict", "regex")
        .agg(F.min(sort_key)["token"].alias("token"))
    )
