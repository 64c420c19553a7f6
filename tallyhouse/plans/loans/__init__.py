"""Library book loans: loan duration and category popularity."""
