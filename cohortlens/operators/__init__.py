"""Relational building blocks of the reports: ticket state, cohorts, the follow-up join,
installers, households and result shaping."""
