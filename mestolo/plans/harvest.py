"""Jobs over crawled listing and recipe pages: extraction, crawl extent,
unique names, attached details, re-crawl candidates and the harvest itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from mestolo.functions.text import join_steps, strip_layout
from mestolo.operators import harvest as H
from mestolo.session import new_run_dir
from mestolo.sources import catalogue as C
from mestolo.sources.catalogue import write_jsonl
from mestolo.sources.tables import LISTING_PAGES, RECIPE_PAGES, read_table

_PAGE_KEYS = ["url", "fetched_at"]


def _listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, LISTING_PAGES)


def _recipe_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, RECIPE_PAGES)


def _parsed_listing(spark: SparkSession, tables_dir: str, part: str) -> DataFrame:
    """One part of each distinct listing page."""
    keys = ["listing", "page_no", "url", "fetched_at"]
    parsed = H.parsed_listing_pages(_listing(spark, tables_dir).where(F.col("html").isNotNull()))
    return H.distinct_pages(parsed.select(*keys, "page_hash", part), keys)


def extract_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recipe card's title and link on each distinct listing page row."""
    parsed = _parsed_listing(spark, tables_dir, "cards")
    return (parsed.select("url", "fetched_at", F.posexplode("cards").alias("pos", "c"))
            .select("url", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.col("c.title").alias("title"), F.col("c.Link").alias("Link")))


def extract_image_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The lazily loaded image address of each card image on listing pages."""
    parsed = _parsed_listing(spark, tables_dir, "images")
    return (parsed.select("url", "fetched_at", F.posexplode("images").alias("pos", "src"))
            .select("url", "fetched_at", F.col("pos").cast("int").alias("pos"), "src"))


def _parsed_recipe_pages(spark: SparkSession, tables_dir: str, part: str) -> DataFrame:
    """One part of each distinct recipe page."""
    parsed = H.parsed_recipe_pages(_recipe_pages(spark, tables_dir).where(F.col("html").isNotNull()))
    return H.distinct_pages(parsed.select(*_PAGE_KEYS, "page_hash", part), _PAGE_KEYS)


def extract_ingredients(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingredient names and raw quantity texts of recipe pages, in page order."""
    parsed = _parsed_recipe_pages(spark, tables_dir, "ingredients")
    return (parsed.select("url", "fetched_at", F.posexplode("ingredients").alias("pos", "i"))
            .select("url", "fetched_at", F.col("pos").cast("int").alias("pos"),
                    F.col("i.name").alias("name"), F.col("i.qty").alias("qty")))


def extract_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Step texts of recipe pages, one string per step container."""
    return _parsed_recipe_pages(spark, tables_dir, "steps").select("url", "fetched_at", "steps")


def strip_quantity_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quantity texts with newlines and tabs removed."""
    return extract_ingredients(spark, tables_dir).select(
        "url", "fetched_at", "pos", strip_layout(F.col("qty")).alias("qty"))


def join_page_steps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each page's steps joined into one tidied, NFKC-normalised text."""
    return extract_steps(spark, tables_dir).select(
        "url", "fetched_at", join_steps(F.col("steps")).alias("Steps"))


def _extent(spark: SparkSession, tables_dir: str) -> DataFrame:
    return H.crawl_extent(_listing(spark, tables_dir))


def crawl_listing(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The listing pages a crawl visits, from page 1 to the first empty or failed page."""
    return (_extent(spark, tables_dir).where(F.col("state") == "kept")
            .select("listing", "page_no", F.col("n_cards").alias("cards")))


def stale_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listing pages that hold cards but lie beyond where the crawl stops."""
    return (_extent(spark, tables_dir).where(F.col("state") == "stale")
            .select("listing", "page_no", F.col("n_cards").alias("cards")))


def crawl_cards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cards of the crawled pages in crawl order."""
    return H.crawl_cards(_extent(spark, tables_dir))


def disambiguate_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every crawled card with a unique recipe name."""
    return H.disambiguate(crawl_cards(spark, tables_dir).persist(StorageLevel.DISK_ONLY))


def attach_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each crawled card with its recipe page's ingredients and steps."""
    cards = disambiguate_names(spark, tables_dir)
    return H.attach(cards, H.page_details(_recipe_pages(spark, tables_dir)))


def recrawl_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crawled cards whose recipe page is missing or failed."""
    cards = disambiguate_names(spark, tables_dir).where(F.col("Link").isNotNull())
    pages = (_recipe_pages(spark, tables_dir)
             .groupBy(F.col("url").alias("Link"))
             .agg(F.max("fetched_at").alias("last_attempt"),
                  F.max(F.col("html").isNotNull()).alias("fetched")))
    joined = cards.join(pages, "Link", "left")
    return (joined.where(~F.coalesce(F.col("fetched"), F.lit(False)))
            .select("seq", "Nome", "Link",
                    F.when(F.col("last_attempt").isNull(), F.lit("never fetched"))
                    .otherwise(F.lit("fetch failed")).alias("reason"),
                    "last_attempt"))


def harvest(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    """``(recipes, rejects)`` of a harvest: one raw recipe per kept card.

    A card without a title or without a successfully fetched page is
    rejected with a reason.
    """
    attached = attach_details(spark, tables_dir)
    reason = (F.when(F.col("Nome").isNull(), F.lit("no title"))
              .when(F.col("steps").isNull(), F.lit("page not fetched")))
    marked = attached.withColumn("reason", reason)
    recipes = H.raw_recipe_columns(marked.where(F.col("reason").isNull()))
    rejects = marked.where(F.col("reason").isNotNull()).select("seq", "Link", "reason")
    return recipes, rejects


def run_harvest(spark: SparkSession, tables_dir: str, out_dir: str) -> DataFrame:
    """Harvest and write ``<out>/recipes`` (JSON lines) and ``<out>/rejects``.

    Returns the harvested recipes as written.
    """
    recipes, rejects = harvest(spark, tables_dir)
    recipes = recipes.persist()
    write_jsonl(recipes, f"{out_dir}/recipes")
    rejects.write.json(f"{out_dir}/rejects")
    return recipes


def harvest_recipes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Harvested raw recipes (``seq, Nome, Link, Ingredienti, Steps``), also written as JSON lines."""
    return run_harvest(spark, tables_dir, new_run_dir(spark, "harvest_recipes"))


def write_keyed_catalogue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harvest written as sharded name-keyed objects, read back."""
    out = new_run_dir(spark, "write_keyed_catalogue")
    recipes, _ = harvest(spark, tables_dir)
    C.write_keyed_catalogue(recipes.persist(), f"{out}/catalogue")
    return C.read_keyed_catalogue(spark, f"{out}/catalogue")[0]


def write_recipe_array(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The harvest written as sharded JSON arrays and as JSON lines; the arrays read back."""
    out = new_run_dir(spark, "write_recipe_array")
    recipes = harvest(spark, tables_dir)[0].persist()
    C.write_recipe_arrays(recipes, f"{out}/arrays")
    C.write_jsonl(recipes, f"{out}/lines")
    return C.read_recipe_arrays(spark, f"{out}/arrays")


def fetch_listing_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fetch every listing page URL again over the network (null html on failure)."""
    from mestolo.sources.web import fetch_pages
    urls = _listing(spark, tables_dir).select("url").distinct()
    return fetch_pages(urls)
