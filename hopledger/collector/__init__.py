"""The collector: schema migrations, startup imports and the service that ingests all feeds."""
