import sys

from actionlake.cli import main

sys.exit(main())
