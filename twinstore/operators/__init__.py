"""DataFrame operators: null-safe joins and differences, schema binding, slices, estimates."""

from twinstore.operators.diff import (
    decoded_keys,
    distinct_missing,
    left_join_null_safe,
    missing_by_key,
    multiset_excess,
    null_safe_keys,
    null_safe_on,
    require_comparable,
    subtract_rows,
)
from twinstore.operators.estimate import (
    approx_distinct,
    approx_missing,
    bernoulli_sample,
    impute_single_missing,
)
from twinstore.operators.schema import FieldSpec, apply_schema, bind_by_name

__all__ = [
    "FieldSpec",
    "apply_schema",
    "approx_distinct",
    "approx_missing",
    "bernoulli_sample",
    "bind_by_name",
    "decoded_keys",
    "distinct_missing",
    "impute_single_missing",
    "left_join_null_safe",
    "missing_by_key",
    "multiset_excess",
    "null_safe_keys",
    "null_safe_on",
    "require_comparable",
    "subtract_rows",
]
