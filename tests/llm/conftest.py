from tests.conftest import data_dir, odd, small, spark  # noqa: F401
