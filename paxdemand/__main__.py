"""``python -m paxdemand <job> ...`` runs a batch job (see ``paxdemand.cli``)."""

from paxdemand.cli import main

raise SystemExit(main())
