"""Convert small Python values to Spark literals."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit
from pyspark.sql.types import DataType


def typed_literal(value: list | dict, data_type: DataType | str) -> Column:
    """Convert a nested list or dict to a single typed literal, avoiding one expression per element."""
    return from_json(lit(json.dumps(value, default=str)), data_type)
