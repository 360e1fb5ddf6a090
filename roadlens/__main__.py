"""``python -m roadlens``: see ``roadlens.cli``."""

import sys

from roadlens.cli import main

main(sys.argv[1:])
