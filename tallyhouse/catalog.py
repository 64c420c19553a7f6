"""Registry of jobs, reports, updates, streams and result readers, keyed by name."""

import importlib
import importlib.util
import inspect
import pkgutil
from collections.abc import Callable
from types import ModuleType

from tallyhouse import plans
from tallyhouse.plans.ads import daily_report
from tallyhouse.plans.kyc import consolidation
from tallyhouse.plans.music import intake as track_intake
from tallyhouse.plans.settlements import ledger
from tallyhouse.plans.vitals import intake
from tallyhouse.sources.csv import import_table
from tallyhouse.streaming import (
    campaign_totals,
    delay_alerts,
    merchant_balances,
    team_alerts,
    vitals_board,
)

_STREAMS = {
    "campaign_totals": campaign_totals,
    "delay_alerts": delay_alerts,
    "merchant_balances": merchant_balances,
    "team_alerts": team_alerts,
    "vitals_board": vitals_board,
}


def jobs() -> dict[str, Callable]:
    """Batch jobs that read CSV exports and write multiple outputs."""
    return {
        domain: module.run for domain, module in _import_domain_modules("job").items()
    }


def reports() -> dict[str, Callable]:
    """Reports and models built from the raw table directory."""
    return {
        name: function
        for module in _import_domain_modules("queries").values()
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }


def updates() -> dict[str, Callable]:
    """Batch jobs that update a stored result."""
    return {
        "customers": consolidation.consolidate_exports,
        "daily_report": daily_report.update_report,
        "ledger": ledger.update_ledger,
        "monitor_intake": intake.load_with_quarantine,
        "raw_table": import_table,
        "track_intake": track_intake.load_with_quarantine,
    }


def streams() -> dict[str, Callable]:
    """Streaming jobs that update a stored result as files arrive."""
    return {name: module.start for name, module in _STREAMS.items()}


def stored_results() -> dict[str, Callable]:
    """Readers for the stored results maintained by batch updates and streaming jobs."""
    return {
        "accepted_readings": intake.read_accepted,
        "accepted_tracks": track_intake.read_accepted,
        "customers": consolidation.read_customers,
        "daily_report": daily_report.read_report,
        "damaged_readings": intake.read_damaged_records,
        "ledger": ledger.read_ledger,
        "ledger_rejects": ledger.read_rejects,
        "quarantined_readings": intake.read_quarantine,
        "quarantined_tracks": track_intake.read_quarantine,
    } | {name: module.read for name, module in _STREAMS.items()}


def _import_domain_modules(name: str) -> dict[str, ModuleType]:
    paths = {
        domain.name: f"{plans.__name__}.{domain.name}.{name}"
        for domain in pkgutil.iter_modules(plans.__path__)
    }
    return {
        domain: importlib.import_module(path)
        for domain, path in paths.items()
        if importlib.util.find_spec(path)
    }
