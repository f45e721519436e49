"""Parse the results of instance pool creation requests."""

from pyspark.sql import DataFrame

from landfall.functions.json import value_or_default, parse_object


def parse_creations(requests_df: DataFrame) -> DataFrame:
    """Replace each response body with ``created_pool_id``, or NULL if the request didn't succeed.

    A status below 400 doesn't guarantee success, because sign-in pages also return 200.
    """
    response_sql = parse_object("body", {"instance_pool_id": "string"})
    pool_id_sql = value_or_default("status < 400", f"{response_sql}.instance_pool_id")
    return requests_df.selectExpr(
        "* EXCEPT (body)", f"{pool_id_sql} AS created_pool_id"
    )
