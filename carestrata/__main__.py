import sys

from carestrata.cli import main

sys.exit(main())
