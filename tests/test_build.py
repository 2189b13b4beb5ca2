"""Three builds in one store, and the command that runs one and fails when a check does."""

import pytest

from vaultline.__main__ import run_build
from vaultline.plans import checks
from vaultline.plans.store import VaultStore


def _fresh(spark, label):
    from vaultline.plans.vault import scratch_store

    return scratch_store(spark, label).root


def test_command_stores_statuses_and_fails(spark, data_dir, tmp_path, capsys):
    vault = str(tmp_path / "vault")
    # The landed orders repeat keys, so that a check fails.
    assert run_build(spark, f"{data_dir}/sf0.001", vault) == 1
    assert VaultStore(spark, vault).count(checks.RESULTS_TABLE) == 8 and '"pit_customer"' in capsys.readouterr().out
