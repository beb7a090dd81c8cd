"""Machine learning models for app events. Predictive models train only on data before a cutoff date."""
