"""Materialize the fact tables for reuse across analyses."""

from roadtally.plans.facts.accidents import FACT_COLUMNS, TYPED_COLUMNS, accidents_with
from roadtally.plans.facts.persons import PERSON_COLUMNS, persons_with
from roadtally.schemas import RAW_COLUMNS
from roadtally.sources import filesystem
from roadtally.sources.tables import ACCIDENT_FACTS, PERSON_FACTS, Tables, write_table


def store_facts(tables: Tables, folder: str) -> Tables:
    """Write the full accident and person fact tables to ``folder`` and return them along with the raw tables.

    Analyses that use the result scan only the columns they need. Rerun this when the raw tables change.
    """
    stored_tables = {name: tables[name] for name in RAW_COLUMNS}
    accident_columns = list(dict.fromkeys([*TYPED_COLUMNS, *FACT_COLUMNS]))
    person_columns = list(dict.fromkeys([*PERSON_COLUMNS, *accident_columns]))
    for name, build_facts, columns in (
        ACCIDENT_FACTS,
        accidents_with,
        accident_columns,
    ), (PERSON_FACTS, persons_with, person_columns):
        stored_tables[name] = write_table(
            build_facts(stored_tables, columns),
            filesystem.join(folder, f"{name}.parquet"),
        )
    return stored_tables
