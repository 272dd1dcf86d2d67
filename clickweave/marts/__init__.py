"""The core data model: staged events, sessions, customer identity, profiles and channel performance."""
