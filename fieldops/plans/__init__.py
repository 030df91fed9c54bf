"""Report plans: the per-work-order base, per-job roll-ups and the reports."""
