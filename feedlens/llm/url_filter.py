"""Allow or block pages using URL rules, and propagate blocks to aliases.

Redirects and canonical links make URLs equivalent. Alias classes are the connected components of
that link graph, so a blocked page cannot bypass the filter through a shortened or mirrored URL.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    explode,
    length,
    lit,
    raise_error,
    size,
    split,
    struct,
    transform,
    when,
)

from feedlens.llm.classes import find_components
from feedlens.llm.steps import materialise, sanitise_utf8
from feedlens.llm.urls import (
    extract_redirect_targets,
    extract_host,
    lower_ascii,
    normalise_url,
    extract_path,
)
from feedlens.operators.ranking import top_per_group
from feedlens.operators.skew import look_up

ALLOW, BLOCK = "allow", "block"


def filter_urls(
    pages: DataFrame, rules: DataFrame, redirects: DataFrame | None = None
) -> DataFrame:
    """Return a `verdict` and `reason` for each row of `pages` (`page_id`, `url`, `html`).

    `rules` has `host`, `path` and `action` (allow or block). A rule matches URLs on its host or any
    subdomain by path prefix. The longest match is returned as `rule`, with ties going to allow.
    Aliases come from canonical links, meta refresh tags, `redirects` (`source`, `target`), and an
    implicit redirect from every URL to its normalised form (see `normalise_url`).

    A URL's own rule always takes precedence (`rule`). Otherwise it inherits the verdict of an
    explicitly allowed alias (`allowed_alias`) or, failing that, a blocked one (`blocked_alias`);
    `decided_by` holds that alias. All other pages are allowed (`default`). `alias_class` is the
    minimum URL in the class.

    A URL that is null or has no `://` has an empty host and path, and no normalised form. Rules
    and redirects containing nulls are ignored. Duplicate pages are kept and get the same verdict.
    """
    url = col("url")
    pages = pages.select("page_id", sanitise_utf8("url"), "html")
    pages = materialise(
        pages.withColumn("targets", extract_redirect_targets(url, col("html"))).drop(
            "html"
        )
    )
    links = pages.select("url", explode("targets").alias("alias"))
    if redirects is not None:
        links = links.union(
            redirects.select(sanitise_utf8("source"), sanitise_utf8("target")).dropna()
        )
    urls = pages.select("url").union(links.select(explode(array("url", "alias"))))
    urls = materialise(urls.dropna().distinct())
    links = links.union(urls.select("url", normalise_url(url))).filter(
        url != col("alias")
    )

    components = find_components(materialise(links)).toDF("url", "alias_class")
    url_rules = urls.join(_match_rules(urls, rules), "url", "left").join(
        components, "url", "left"
    )
    url_rules = materialise(
        url_rules.withColumn("alias_class", coalesce("alias_class", "url"))
    )
    # "allow" sorts before "block", so the minimum of each class is the entry that takes precedence.
    class_actions = url_rules.dropna(subset="action").groupBy("alias_class")
    class_actions = class_actions.agg(F.min(struct("action", "url")).alias("precedent"))
    decisions = look_up(url_rules, class_actions, ["alias_class"], "left")

    is_unmatched = col("action").isNull()
    reason = (
        when(~is_unmatched, "rule")
        .when(col("precedent.action") == ALLOW, "allowed_alias")
        .when(col("precedent.action") == BLOCK, "blocked_alias")
    )
    return pages.join(decisions, "url", "left").select(
        "page_id",
        extract_host(url).alias("host"),
        extract_path(url).alias("path"),
        "rule",
        coalesce("action", "precedent.action", lit(ALLOW)).alias("verdict"),
        reason.otherwise("default").alias("reason"),
        when(is_unmatched, col("precedent.url")).alias("decided_by"),
        "alias_class",
    )


def _match_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """Return the best-matching `rule` and its `action` for each URL that has a match."""
    action = when(col("action").isin(ALLOW, BLOCK), col("action")).otherwise(
        raise_error(concat(lit("A rule must allow or block, not: "), "action"))
    )
    rules = rules.select(
        lower_ascii(col("host")).alias("host"), "path", "action"
    ).dropna()
    # Materialise the rules so Spark has size statistics to decide whether to broadcast them.
    rules = materialise(rules.withColumn("action", action))
    host_suffixes = transform(
        "labels", lambda _, i: array_join(F.slice("labels", i + 1, size("labels")), ".")
    )
    matches = (
        urls.withColumn("labels", split(extract_host(col("url")), r"\."))
        .select("url", explode(host_suffixes).alias("host"))
        .join(rules, "host")
        .filter(extract_path(col("url")).startswith(col("path")))
        .select("url", concat("host", "path").alias("rule"), "action")
    )
    return top_per_group(
        matches, ["url"], [-length("rule"), "action", "rule"], 1, rank_as=None
    )
