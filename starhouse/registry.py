"""Registry of built-in queries by name, for the CLI and other callers that list them."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from starhouse.analytics import queries as analytics
from starhouse.learning import queries as learning
from starhouse.model import previews
from starhouse.model import queries as model
from starhouse.plans import queries as plans
from starhouse.quality import queries as quality
from starhouse.streaming import queries as streaming

QUERIES: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module in (plans, model, previews, analytics, quality, streaming, learning)
    for name, member in vars(module).items()
    if inspect.isfunction(member)
    and member.__module__ == module.__name__
    and name[0] != "_"
}
