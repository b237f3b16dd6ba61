"""Models and reports: staging, marts, change-feed audits and metric analytics."""
