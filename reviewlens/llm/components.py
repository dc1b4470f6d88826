"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reviewlens.llm.common import stored
from reviewlens.operators import components as shared


def components(links: DataFrame) -> DataFrame:
    """Rows ``id, root`` for every end of the links ``a, b``; intermediate tables go with the open ``scratch_tables``."""
    return shared.components(links, lambda df: stored(df, "links"))
