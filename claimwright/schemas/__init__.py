"""Source schema checks: column validation, snapshots, drift detection and type checks."""
