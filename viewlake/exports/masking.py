"""Row-level security and column masking for analysts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from viewlake.events.model import APP_EVENTS
from viewlake.functions.time import iso_date_sql
from viewlake.lake import Lake
from viewlake.tables.catalog import quote_text


def create_masked_view(
    lake: Lake,
    view_name: str,
    countries: Sequence[str],
    salt: str,
    source: str = APP_EVENTS,
) -> DataFrame:
    """Create a view of app events for the given countries, with user IDs replaced by salted hashes.

    Event IDs, profile IDs, partition keys and search queries are excluded. The salt is part of the view
    definition, so analysts should be allowed to select from the view but not to describe it.
    """
    if not countries:
        raise ValueError("A masked view needs at least one country")
    view = lake.table(view_name)
    source_table = lake.raw(source)
    source_table.require()
    view.create_view(f"""
        SELECT sha2(concat({quote_text(salt)}, user_id), 256) AS user_hash,
               {iso_date_sql("event_timestamp")} AS event_date,
               event_type, title_id, device_type,
               trim(upper(country)) AS country
        FROM {source_table.qualified_name}
        WHERE trim(upper(country)) IN ({", ".join(quote_text(country.strip().upper()) for country in countries)})
        """)
    return view.read()
