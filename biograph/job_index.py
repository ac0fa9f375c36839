"""Registry of all jobs that can be run by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from biograph.graph import jobs as graph_jobs
from biograph.learning import jobs as learning_jobs
from biograph.network import jobs as network_jobs
from biograph.plans import jobs as build_jobs
from biograph.plans import table_jobs
from biograph.quality import audits, feed_checks
from biograph.reports import diseases, enrichment, estimates, genes
from biograph.streaming import jobs as stream_jobs
from biograph.views import columns, groups, joins, parts, scans, text

_JOB_MODULES = (
    *(table_jobs, build_jobs, graph_jobs, feed_checks, audits, stream_jobs),
    *(genes, diseases, enrichment, estimates, network_jobs, learning_jobs),
    *(scans, columns, joins, groups, text, parts),
)

# A job is any public function in these modules whose first two parameters are spark and input_root.
JOBS: dict[str, Callable[..., DataFrame]] = {
    name: function
    for module in _JOB_MODULES
    for name, function in vars(module).items()
    if inspect.isfunction(function)
    and not name.startswith("_")
    and list(inspect.signature(function).parameters)[:2] == ["spark", "input_root"]
}
