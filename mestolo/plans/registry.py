"""The catalogue of jobs by name, for the command line and the tests."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from mestolo.plans import recipes, reports

Job = Callable[[SparkSession, str], DataFrame]


def _harvest_jobs() -> dict[str, Job]:
    from mestolo.plans import harvest
    return {
        "extract_listing": harvest.extract_listing,
        "extract_image_links": harvest.extract_image_links,
        "extract_ingredients": harvest.extract_ingredients,
        "extract_steps": harvest.extract_steps,
        "strip_quantity_layout": harvest.strip_quantity_layout,
        "join_steps": harvest.join_page_steps,
        "crawl_listing": harvest.crawl_listing,
        "stale_listing_pages": harvest.stale_listing_pages,
        "disambiguate_names": harvest.disambiguate_names,
        "attach_details": harvest.attach_details,
        "recrawl_candidates": harvest.recrawl_candidates,
        "harvest_recipes": harvest.harvest_recipes,
        "fetch_pages": harvest.fetch_listing_pages,
        "write_keyed_catalogue": harvest.write_keyed_catalogue,
        "write_recipe_array": harvest.write_recipe_array,
    }


def _index_jobs() -> dict[str, Job]:
    from mestolo.plans import index
    return {
        "index_cleaned_recipes": index.index_cleaned_recipes,
        "pending_index_docs": index.pending_index_docs,
        "reset_recipe_index": index.reset_recipe_index,
        "rebuild_recipe_index": index.rebuild_recipe_index,
        "recipe_dashboard": index.recipe_dashboard,
    }
