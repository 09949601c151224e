import sys

from sway.cli import main

sys.exit(main())
