"""The command-line job registry."""

from sway import cli


def test_registry_lists_every_job_once():
    names = cli.jobs()
    for name in ("elite_yearly_influence", "neighbour_influence", "features_bin21", "tree_rules",
                 "influence_study", "business_influence_exposure"):
        assert name in names
    assert "influence_job" not in names and "feature_set" not in names


def test_list_prints_jobs(capsys):
    assert cli.main(["--list"]) == 0
    out = capsys.readouterr().out.splitlines()
    assert len(out) == len(cli.jobs())
