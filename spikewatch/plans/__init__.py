"""The screening jobs and reports, composed from the operators."""
