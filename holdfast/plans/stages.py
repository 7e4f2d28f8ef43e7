"""Stage-level checkpointing, so a restarted job resumes after its last completed stage."""

import logging
from collections.abc import Callable, Mapping

from holdfast.settings import utc_now
from holdfast.sources.warehouse import Warehouse

_LOG = logging.getLogger(__name__)


def run_stages(
    warehouse: Warehouse, run_id: str, stages: Mapping[str, Callable[[], object]]
) -> None:
    """Run stages in order, skipping those already completed for ``run_id`` and stopping at the first failure.

    A stage can be interrupted at any point, so it must be idempotent and overwrite any output of an earlier attempt.
    """
    completed_stages = warehouse.parts("stages", run_id)
    for stage_name, run_stage in stages.items():
        if stage_name not in completed_stages:
            _LOG.info("Run %s: starting %s", run_id, stage_name)
            run_stage()
            with warehouse.publish("stages", run_id, stage_name) as release:
                release.write_json("stage", {"finished_at": utc_now()})
