"""Classify URLs by explicit host and path rules, falling back to a weighted term blocklist."""

from __future__ import annotations

import string
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from geopadron.llm.frames import with_fields

# A single match on one of these terms flags a URL as adult content, pharmaceutical spam or piracy.
STRICT_TERMS = (
    "camgirls",
    "cialis",
    "hentai",
    "keygen",
    "onlinecasino",
    "porn",
    "porno",
    "sexcam",
    "viagra",
    "warez",
    "xxx",
)
# Terms from those categories, plus gambling and advertising, that also have legitimate uses.
TOPIC_TERMS = (
    "ads",
    "adult",
    "bet",
    "bets",
    "betting",
    "casino",
    "crack",
    "escort",
    "gambling",
    "jackpot",
    "lottery",
    "nude",
    "payday",
    "pharmacy",
    "pills",
    "poker",
    "replica",
    "roulette",
    "sex",
    "slots",
    "spam",
    "torrent",
)
# Promotional terms, which carry half weight.
SPAM_TERMS = (
    "bonus",
    "buy",
    "cash",
    "cheap",
    "click",
    "discount",
    "free",
    "hot",
    "live",
    "loans",
    "track",
    "win",
)
SOFT_TERMS = dict.fromkeys(TOPIC_TERMS, 1.0) | dict.fromkeys(SPAM_TERMS, 0.5)


class UrlRule(NamedTuple):
    """``verdict``, allow or block, for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


@dataclass(frozen=True)
class TermBlocklist:
    """Blocks on any strict term, or at least ``min_soft_terms`` distinct soft terms whose total weight reaches ``soft_limit``."""

    strict: Sequence[str] = STRICT_TERMS
    soft: Mapping[str, float] = field(default_factory=SOFT_TERMS.copy)
    min_soft_terms: int = 2
    soft_limit: float = 1.5


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    blocklist: TermBlocklist = TermBlocklist(),
    url_col: str = "url",
) -> DataFrame:
    """Add or replace host, path, strict_terms, soft_terms, soft_weight, rule and verdict, without a shuffle.

    The longest matching rule takes precedence. Ties are broken by the longer host, then by block over allow.
    Terms are matched against the full percent-decoded, lowercased URL, and must have no letter on either
    side, so "sussex" does not match "sex". A null URL has no terms and is allowed. A URL that is null or has
    no ``://`` gets an empty host and path, and matches no rule.
    """
    if any(rule.verdict not in ("allow", "block") or not rule.host for rule in rules):
        raise ValueError("a rule needs a host and the verdict allow or block")
    url = F.coalesce(F.col(url_col).cast("string"), F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    host = F.translate(host, string.ascii_uppercase, string.ascii_lowercase)
    parsed_df = with_fields(pages, _find_terms(url, blocklist)).withColumns(
        {"host": host, "path": path}
    )
    with_rule_df = parsed_df.withColumn("rule", _longest_matching_rule(rules))

    is_soft_hit = (F.size("soft_terms") >= blocklist.min_soft_terms) & (
        F.col("soft_weight") >= blocklist.soft_limit
    )
    term_verdict = F.when(
        (F.size("strict_terms") > 0) | is_soft_hit, "block"
    ).otherwise("allow")
    verdict_cols = {
        "verdict": F.coalesce("rule.verdict", term_verdict),
        "rule": F.concat("rule.host", "rule.path"),
    }
    return with_rule_df.withColumns(verdict_cols)


def _longest_matching_rule(rules: Sequence[UrlRule]) -> Column:
    """Return the longest matching rule. Rules are inlined in the query plan, which suits tens or hundreds of them."""
    sorted_rules = sorted(
        rules,
        key=lambda rule: (len(rule.host + rule.path), len(rule.host), rule.verdict),
        reverse=True,
    )
    rule_array = F.array(
        *(
            F.struct(F.lit(rule.verdict), F.lit(rule.host.lower()), F.lit(rule.path))
            for rule in sorted_rules
        )
    )

    def matches_url(rule: Column) -> Column:
        host_matches = (F.col("host") == rule["host"]) | F.col("host").endswith(
            F.concat(F.lit("."), rule["host"])
        )
        return host_matches & F.col("path").startswith(rule["path"])

    return F.get(
        F.filter(
            rule_array.cast(
                "array<struct<verdict: string, host: string, path: string>>"
            ),
            matches_url,
        ),
        0,
    )


def _find_terms(url: Column, blocklist: TermBlocklist) -> Column:
    strict_terms = {term.lower() for term in blocklist.strict if term}
    soft_weights = {
        term.lower(): weight for term, weight in blocklist.soft.items() if term
    }
    terms_type = pa.list_(pa.string())
    result_type = pa.struct(
        {
            "strict_terms": terms_type,
            "soft_terms": terms_type,
            "soft_weight": pa.float64(),
        }
    )

    def search(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        automaton = ahocorasick.Automaton()
        for term in {*strict_terms, *soft_weights}:
            automaton.add_word(term, term)
        automaton.make_automaton()

        def match_terms(raw_url: str) -> tuple[list[str], list[str], float]:
            text = f" {unquote(raw_url).lower()} "
            matches = automaton.iter(text) if len(automaton) else ()
            terms = {
                term
                for end, term in matches
                if not (text[end - len(term)].isalpha() or text[end + 1].isalpha())
            }
            soft_matches = sorted(terms & soft_weights.keys())
            return (
                sorted(terms & strict_terms),
                soft_matches,
                float(sum(soft_weights[term] for term in soft_matches)),
            )

        for urls in batches:
            yield pa.array(
                [match_terms(raw_url) for raw_url in urls.to_pylist()], result_type
            )

    schema = "strict_terms array<string>, soft_terms array<string>, soft_weight double"
    return F.arrow_udf(search, schema).asNondeterministic()(F.make_valid_utf8(url))
