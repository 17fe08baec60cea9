"""Harvesting recipe pages: crawl extent, cards, unique names and details.

Pages are parsed once, in the task that reads them, and only their extracted
parts travel through shuffles.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from mestolo.functions.columns import bind
from mestolo.functions.html import listing_page_parts, recipe_page_parts
from mestolo.functions.text import join_steps, strip_layout
from mestolo.operators.ingredients import last_wins


def distinct_pages(parsed: DataFrame, keys: list[str]) -> DataFrame:
    """Parsed pages, identical rows once; ``page_hash`` stands for the HTML, which is not shuffled."""
    return parsed.dropDuplicates([*keys, "page_hash"])


def parsed_listing_pages(listing_pages: DataFrame) -> DataFrame:
    """Listing pages with ``cards`` and ``images`` (null for failed fetches) and ``page_hash`` instead of their HTML."""
    p = listing_page_parts(F.col("html"))
    return listing_pages.withColumns({"_parts": p, "page_hash": F.sha2("html", 256)}).select(
        "*", F.col("_parts.cards").alias("cards"), F.col("_parts.images").alias("images")).drop("_parts", "html")


def parsed_recipe_pages(recipe_pages: DataFrame) -> DataFrame:
    """Recipe pages with ``ingredients`` and ``steps`` (null for failed fetches) and ``page_hash`` instead of their HTML."""
    p = recipe_page_parts(F.col("html"))
    return recipe_pages.withColumns({"_parts": p, "page_hash": F.sha2("html", 256)}).select(
        "*", F.col("_parts.ingredients").alias("ingredients"),
        F.col("_parts.steps").alias("steps")).drop("_parts", "html")


def latest_fetch(pages: DataFrame, keys: list[str], require_html: bool = False) -> DataFrame:
    """The latest fetch per ``keys``: largest ``fetched_at``, ties by HTML
    ascending (nulls first). With ``require_html`` only successful fetches count.

    Pages are small when compressed but slow to parse, so they are dealt out to
    all cores by number, not by size.
    """
    src = pages.where(F.col("html").isNotNull()) if require_html else pages
    src = src.repartition(4 * pages.sparkSession.sparkContext.defaultParallelism, *keys)
    w = Window.partitionBy(*keys).orderBy(F.desc("fetched_at"), F.asc_nulls_first("html"))
    return src.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def crawl_extent(listing_pages: DataFrame) -> DataFrame:
    """Per listing page number (latest fetch): ``listing, page_no, n_cards, cards, state``.

    ``state`` is ``kept`` for pages 1.. up to, not including, the first empty,
    failed or missing page, ``stale`` for later pages that hold cards, and
    ``after`` for the stop page and later pages without cards.
    """
    latest = parsed_listing_pages(latest_fetch(listing_pages.where(F.col("page_no") >= 1), ["listing", "page_no"]))
    pages = latest.select("listing", "page_no",
                          F.when(F.col("page_hash").isNotNull(), F.size("cards")).cast("int").alias("n_cards"), "cards")
    bad = F.col("n_cards").isNull() | (F.col("n_cards") == 0)
    pages = pages.withColumn("_rn", F.row_number().over(Window.partitionBy("listing").orderBy("page_no")))
    # The first failed/empty page, or the first page number with no row.
    stop_here = F.when(bad, F.col("page_no")).when(F.col("page_no") != F.col("_rn"), F.col("_rn"))
    pages = pages.withColumn("stop_page", F.min(stop_here).over(Window.partitionBy("listing")))
    state = (F.when(F.col("stop_page").isNull() | (F.col("page_no") < F.col("stop_page")), F.lit("kept"))
             .when((F.col("page_no") > F.col("stop_page")) & (F.col("n_cards") > 0), F.lit("stale"))
             .otherwise(F.lit("after")))
    return pages.withColumn("state", state).drop("_rn")


def crawl_cards(extent: DataFrame) -> DataFrame:
    """Cards of the kept pages in crawl order with a 0-based ``seq``.

    ``seq`` is the listing's starting position, plus the page's position in
    its listing, plus the card's on its page. Only one row per listing, with
    its number of cards, is ever ordered across listings. The kept pages are
    needed for both, so they are stored: plans that hold parsed pages can't
    share a shuffle, and would parse every page twice.
    """
    kept = extent.where(F.col("state") == "kept").select("listing", "page_no", "n_cards", "cards").persist(StorageLevel.DISK_ONLY)
    earlier = lambda window: F.coalesce(F.sum("n_cards").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    listings = (kept.groupBy("listing").agg(F.sum("n_cards").alias("n_cards"))
                .select("listing", earlier(Window.orderBy("listing")).alias("_before")))
    pages = kept.withColumn("_within", earlier(Window.partitionBy("listing").orderBy("page_no")))
    starts = pages.join(listings, "listing").withColumn("_start", F.col("_before") + F.col("_within"))
    return (starts.select("listing", "page_no", "_start", F.posexplode("cards").alias("pos", "card"))
            .select((F.col("_start") + F.col("pos")).cast("long").alias("seq"),
                    "listing", "page_no", F.col("pos").cast("int").alias("pos"),
                    F.col("card.title").alias("title"), F.col("card.Link").alias("Link")))


def _stem(title: Column) -> Column:
    return F.regexp_replace(title, r"[0-9]+$", "")


class _Names:
    """The names taken within one stem. What is kept grows with the different titles, not with the cards."""

    def __init__(self) -> None:
        self.titles: set[str] = set()
        self.free: dict[str, int] = {}  # all suffixes of a title below this one are taken

    def taken(self, name: str) -> bool:
        if name in self.titles:
            return True
        for at in range(len(name) - 1, max(len(name) - 18, 0) - 1, -1):  # no suffix ever gets longer
            if name[at] not in "0123456789":
                return False
            if (name[at] != "0" or at == len(name) - 1) and int(name[at:]) < self.free.get(name[:at], 0):
                return True
        return False

    def give(self, title: str) -> str:
        if not self.taken(title):
            self.titles.add(title)
            return title
        suffix = self.free.get(title, 0)
        while self.taken(f"{title}{suffix}"):
            suffix += 1
        self.free[title] = suffix + 1
        return f"{title}{suffix}"


def _resolve_collisions(pdf: pd.DataFrame) -> pd.DataFrame:
    """Sequential renaming for one stem whose cards carry several titles."""
    pdf, names = pdf.sort_values("seq"), _Names()
    return pd.DataFrame({"seq": pdf["seq"].to_numpy(), "Nome": [names.give(title) for title in pdf["title"]]})


def _resolve_stems(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The same for any number of stems, whose cards follow each other in crawl order."""
    stem, names = None, _Names()
    for batch in batches:
        out = []
        for card_stem, title in zip(batch["stem"], batch["title"]):
            if card_stem != stem:
                stem, names = card_stem, _Names()
            out.append(names.give(title))
        yield pd.DataFrame({"seq": batch["seq"].to_numpy(), "Nome": out})


def disambiguate(cards: DataFrame) -> DataFrame:
    """Unique names: a repeated title gets the first free numeric suffix.

    Names can only collide within a stem (the title without trailing
    digits). For a stem with a single distinct title the n-th card simply
    gets suffix n-2, computed from per-page counts and a running sum, so a
    very frequent title is never sorted card by card in one task. Stems with
    several titles (``Pane`` and ``Pane0``) are resolved in crawl order, card
    by card as they stream past, so none is held in memory. A null title gives
    a null name and blocks nothing.
    """
    titled = cards.where(F.col("title").isNotNull()).withColumn("stem", _stem(F.col("title")))
    titles_per_stem = (titled.groupBy("stem").agg(F.count_distinct("title").alias("_titles")))
    titled = titled.join(titles_per_stem, "stem")
    simple = titled.where(F.col("_titles") == 1)
    # Occurrence index of a card among cards with its title, via page counts.
    per_page = simple.groupBy("title", "listing", "page_no").agg(F.count(F.lit(1)).alias("_n"))
    w_pages = (Window.partitionBy("title").orderBy("listing", "page_no")
               .rowsBetween(Window.unboundedPreceding, -1))
    per_page = per_page.withColumn("_before", F.coalesce(F.sum("_n").over(w_pages), F.lit(0)))
    w_in_page = Window.partitionBy("title", "listing", "page_no").orderBy("pos")
    simple = (simple.join(per_page, ["title", "listing", "page_no"])
              .withColumn("_occ", F.col("_before") + F.row_number().over(w_in_page)))
    simple_named = simple.select("seq", F.when(F.col("_occ") == 1, F.col("title"))
                                 .otherwise(F.concat(F.col("title"), (F.col("_occ") - 2).cast("string")))
                                 .alias("Nome"))
    colliding = (titled.where(F.col("_titles") > 1).select("stem", "seq", "title")
                 .repartition("stem").sortWithinPartitions("stem", "seq").mapInPandas(_resolve_stems, "seq long, Nome string"))
    names = simple_named.unionByName(colliding)
    return (cards.join(names, "seq", "left")
            .select("seq", "title", "Link", "Nome"))


def page_details(recipe_pages: DataFrame) -> DataFrame:
    """Per url, the latest successful fetch's ingredients and steps."""
    parsed = parsed_recipe_pages(latest_fetch(recipe_pages, ["url"], require_html=True))
    return parsed.select("url", "fetched_at", "ingredients", "steps")


def attach(cards: DataFrame, details: DataFrame) -> DataFrame:
    """Left join of cards with their pages' details; failed pages keep the card."""
    d = details.select(F.col("url").alias("_url"), "ingredients", "steps")
    return (cards.join(d, cards["Link"] == d["_url"], "left")
            .select("seq", "Nome", "Link", "ingredients", "steps"))


def raw_recipe_columns(attached: DataFrame) -> DataFrame:
    """Harvested form: ``Ingredienti`` as an ordered name -> quantity map
    (repeated names: first position, last quantity; newlines and tabs removed)
    and ``Steps`` joined and NFKC-normalised."""
    entries = F.transform("ingredients", lambda e: F.struct(e["name"].alias("name"),
                                                            strip_layout(e["qty"]).alias("qty")))
    collapsed = F.filter(bind(entries, last_wins), lambda e: e["name"].isNotNull())
    ingr = F.map_from_entries(F.transform(collapsed, lambda e: F.struct(e["name"], e["qty"])))
    return attached.select("seq", "Nome", "Link", ingr.alias("Ingredienti"),
                           join_steps(F.col("steps")).alias("Steps"))


NO_TITLE, NOT_FETCHED = "no title", "page not fetched"
NAMELESS, NO_QUANTITY = "ingredient without a name", "null quantity"


def publishable(attached: DataFrame) -> DataFrame:
    """``seq, Nome, Link, Steps, Ingredienti, reason`` of listed cards with their pages' details.

    ``Ingredienti`` is an array of ``{name, qty}`` in page order; a repeated
    name keeps its first position and last quantity. ``reason`` is the first
    that keeps a recipe from being published, null if none does.
    """
    entries = F.transform("ingredients", lambda e: F.struct(e["name"].alias("name"), strip_layout(e["qty"]).alias("qty")))
    d = attached.withColumn("_nameless", F.exists("ingredients", lambda e: e["name"].isNull()))
    d = d.withColumn("Ingredienti", F.when(~F.col("_nameless"), bind(entries, last_wins)))
    reason = (F.when(F.col("Nome").isNull(), F.lit(NO_TITLE)).when(F.col("steps").isNull(), F.lit(NOT_FETCHED))
              .when(F.col("_nameless"), F.lit(NAMELESS)).when(F.exists("Ingredienti", lambda e: e["qty"].isNull()), F.lit(NO_QUANTITY)))
    return d.select("seq", "Nome", "Link", join_steps(F.col("steps")).alias("Steps"), "Ingredienti", reason.alias("reason"))


def recipe_content() -> Column:
    """Hash of what makes two versions of a recipe differ."""
    return F.sha2(F.to_json(F.struct("Steps", "Ingredienti")), 256)


def changed_recipes(harvested: DataFrame, known: DataFrame) -> DataFrame:
    """``Link, status, Nome, Steps, Ingredienti`` of harvested recipes that are ``new`` or ``changed``.

    ``known`` has the :func:`recipe_content` of the current version of each ``Link``.
    Names of recipes aren't compared, as their suffixes depend on the crawl. A
    link that is listed several times counts once, as listed first.
    """
    first = (harvested.groupBy("Link").agg(F.min_by(F.struct("Nome", "Steps", "Ingredienti"), "seq").alias("r"))
             .select("Link", "r.*").withColumn("_new", recipe_content()))
    both = first.join(known.select("Link", F.col("content").alias("_old")), "Link", "left")
    status = F.when(F.col("_old").isNull(), F.lit("new")).when(F.col("_old") != F.col("_new"), F.lit("changed"))
    return both.withColumn("status", status).where(F.col("status").isNotNull()).select("Link", "status", "Nome", "Steps", "Ingredienti")
