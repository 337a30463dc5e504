"""The school-directory jobs and reports, composed from the operators."""
