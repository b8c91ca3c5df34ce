"""Report static assets that pages reference but that would fail to load."""

from pyspark.sql import DataFrame

from footfall.reports.pages import page_assets
from footfall.sources import VersionedTable
from footfall.sources.scratch import checkpoint

ASSET_PROBLEMS_TABLE = "asset_problems"


def check_page_assets(
    site_pages: DataFrame, static_files: DataFrame, output_folder: str
) -> DataFrame:
    """Write unresolved assets to the ``asset_problems`` table and return all assets."""
    assets = checkpoint(page_assets(site_pages, static_files))
    problems_table = VersionedTable(
        site_pages.sparkSession, f"{output_folder}/{ASSET_PROBLEMS_TABLE}"
    )
    problems_table.replace(assets.filter("verdict <> 'found'"))
    return assets
