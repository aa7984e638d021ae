"""Whole jobs: target creation, table copies with reconciliation and audit, resume and retries."""
