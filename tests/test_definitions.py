"""Check every job that has an exact result against its SQL definition.

Each job runs twice: with codegen on the sample tables, and with large-data plans on a messy fleet.
"""

from concurrent.futures import ThreadPoolExecutor

import pytest

from landfall.jobs import JOBS
from landfall.sql_definitions import get_statement_names
from tests.support import (
    LARGE_DATA_CONF,
    CODEGEN_CONF,
    assert_matches_definition,
    get_definition_rows,
    settings,
)

DEFINITIONS = {name: name for name in JOBS if name in get_statement_names()}
DEFINITIONS["migration_report"] = "check_verdicts"
SETTINGS = {"sample_dir": CODEGEN_CONF, "messy_dir": LARGE_DATA_CONF}


@pytest.fixture(scope="module", params=SETTINGS)
def comparisons(request, spark):
    """Run the selected comparisons concurrently, since a single one leaves most cores idle."""
    data_dir = request.getfixturevalue(request.param)
    module_items = [
        item for item in request.session.items if item.module is request.module
    ]
    comparison_items = [
        item for item in module_items if "comparisons" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in comparison_items)

    def compare(name):
        assert_matches_definition(
            JOBS[name](spark, data_dir), DEFINITIONS[name], data_dir
        )

    with settings(spark, SETTINGS[request.param]), ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(compare, name) for name in job_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", DEFINITIONS)
def test_job_matches_sql_definition(comparisons, name):
    comparisons[name].result()


@pytest.mark.parametrize("definition", sorted(set(DEFINITIONS.values())))
def test_definition_returns_rows_for_at_least_one_dataset(
    sample_dir, messy_dir, definition
):
    assert get_definition_rows(definition, messy_dir) or get_definition_rows(
        definition, sample_dir
    )
