import sys

from dunlin.cli import main

sys.exit(main())
