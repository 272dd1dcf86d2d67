"""Registry of built-in queries, collected by name from the public functions of each package's ``queries`` module.

Each query takes a SparkSession and a data directory and returns a DataFrame. Any other arguments are optional.
"""

from inspect import getmodule, isfunction

from clickweave.learning import queries as learning
from clickweave.marts import queries as marts
from clickweave.plans import queries as plans
from clickweave.quality import queries as quality
from clickweave.reports import queries as reports
from clickweave.sources import queries as sources
from clickweave.streaming import queries as streaming

QUERY_REGISTRY = {
    name: query
    for module in (marts, sources, plans, quality, reports, streaming, learning)
    for name, query in vars(module).items()
    if isfunction(query) and getmodule(query) is module and not name.startswith("_")
}
