"""Look up built-in queries by name for the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fleetgauge.plans.capture import queries as capture
from fleetgauge.plans.configuration import queries as configuration
from fleetgauge.plans.export import queries as export
from fleetgauge.plans.history import queries as history
from fleetgauge.plans.learning import queries as learning
from fleetgauge.plans.network import queries as network
from fleetgauge.plans.samples import queries as samples
from fleetgauge.plans.streams import queries as streams

Query = Callable[[SparkSession, str], DataFrame]


def all_queries() -> dict[str, Query]:
    """Return all public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            configuration,
            samples,
            capture,
            export,
            history,
            network,
            learning,
            streams,
        )
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
