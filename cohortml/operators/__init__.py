"""DataFrame operators for preprocessing, data splitting, selection and evaluation."""
