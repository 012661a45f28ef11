"""Registry of all jobs and reports by name, used by the CLI."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from greenledger.plans import refresh
from greenledger.plans.emissions import audits as emission_audits
from greenledger.plans.emissions import jobs as emission_jobs
from greenledger.plans.emissions import reports as emission_reports
from greenledger.plans.pressure import audits as pressure_audits
from greenledger.plans.pressure import exposure, maps, overlay
from greenledger.plans.pressure import jobs as pressure_jobs
from greenledger.plans.pressure import reports as pressure_reports
from greenledger.plans.quality import fan_out, profiles
from greenledger.plans.sites import boundaries
from greenledger.plans.sites import jobs as site_jobs
from greenledger.plans.sites import reports as site_reports
from greenledger.plans.threats import audits as threat_audits
from greenledger.plans.threats import intensity, patterns, site_types, suggestions
from greenledger.plans.threats import jobs as threat_jobs
from greenledger.plans.threats import reports as threat_reports
from greenledger.plans.trees import audits as tree_audits
from greenledger.plans.trees import jobs as tree_jobs
from greenledger.plans.trees import places
from greenledger.plans.trees import reports as tree_reports
from greenledger.streaming import jobs as streams

_MODULES = (
    (refresh, profiles, fan_out),
    (site_jobs, site_reports, boundaries),
    (
        threat_jobs,
        threat_audits,
        threat_reports,
        patterns,
        intensity,
        site_types,
        suggestions,
    ),
    (tree_jobs, tree_audits, tree_reports, places),
    (emission_jobs, emission_audits, emission_reports),
    (pressure_jobs, pressure_audits, pressure_reports, overlay, exposure, maps),
    (streams,),
)


def _is_job(module, name: str, member: object) -> bool:
    """Check whether `member` is a public function defined in `module` that takes `(spark, input_dir)` first."""
    defined_here = (
        inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    )
    return defined_here and list(inspect.signature(member).parameters)[:2] == [
        "spark",
        "input_dir",
    ]


JOBS: dict[str, Callable[..., DataFrame]] = {
    name: member
    for module_group in _MODULES
    for module in module_group
    for name, member in vars(module).items()
    if _is_job(module, name, member)
}
