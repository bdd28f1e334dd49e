"""Reconcile schedules against rosters, the publisher's control totals and the territory lookup."""
