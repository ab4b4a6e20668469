"""Registry of all library queries, keyed by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from earshot.plans.audiences import queries as audiences
from earshot.plans.campaign import queries as campaign
from earshot.plans.deliveries import queries as deliveries
from earshot.plans.evaluation import queries as evaluation
from earshot.plans.listening import queries as listening
from earshot.plans.models import queries as models
from earshot.plans.recommendations import queries as recommendations
from earshot.plans.sends import queries as sends
from earshot.plans.staging import queries as staging
from earshot.plans.steps import queries as steps
from earshot.plans.targeting import queries as targeting
from earshot.streaming import queries as streaming

Query = Callable[[SparkSession, str], DataFrame]

_QUERY_MODULES = (
    campaign,
    staging,
    steps,
    deliveries,
    models,
    recommendations,
    targeting,
    sends,
    audiences,
    evaluation,
    listening,
    streaming,
)


def all_queries() -> dict[str, Query]:
    """Return the public functions of every ``queries.py`` by name, in module order."""
    return {
        name: function
        for module in _QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
