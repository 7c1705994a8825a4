from tests.fixtures import (
    compiled_stages,
    data_root,
    database,
    landing_dir,
    nothing_is_small,
    odd_dir,
    spark,
)

__all__ = [
    "compiled_stages",
    "data_root",
    "database",
    "landing_dir",
    "nothing_is_small",
    "odd_dir",
    "spark",
]
