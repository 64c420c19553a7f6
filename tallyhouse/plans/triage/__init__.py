"""Hospital triage: patient wait times."""
