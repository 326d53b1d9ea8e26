"""Monthly jobs: the operators wired into stage-table runs."""
